-- uses: dated_orders
WITH firsts AS (
    SELECT business_day, min(arrived_at) AS first_arrival,
           epoch(first_arrival - (business_day + INTERVAL 25 HOUR)) / 3600 AS hours_late,
           epoch((SELECT max(arrived_at) FROM dated_orders) - (business_day + INTERVAL 25 HOUR))
               / 3600 AS hours_passed
    FROM dated_orders
    GROUP BY business_day, order_id, line_no
)
SELECT business_day, count(*) AS lines,
       avg((hours_late <= 1)::INT) FILTER (hours_passed >= 1) AS share_after_1h,
       avg((hours_late <= 8)::INT) FILTER (hours_passed >= 8) AS share_after_8h,
       avg((hours_late <= 24)::INT) FILTER (hours_passed >= 24) AS share_after_24h,
       avg((hours_late <= 72)::INT) FILTER (hours_passed >= 72) AS share_after_72h,
       max(first_arrival) FILTER (hours_passed >= 72) AS complete_at,
       bool_and(hours_passed >= 72) AS is_settled
FROM firsts
GROUP BY ALL
