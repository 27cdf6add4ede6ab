-- uses: dated_orders, ddays
WITH past AS (
    SELECT dday, rank() OVER (ORDER BY dday) AS turn FROM ddays WHERE dday < DATE '2024-11-01'
), sales AS (
    SELECT shop_id, turn, coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS usd
    FROM dated_orders
    JOIN past ON dday = business_day
    GROUP BY ALL
)
SELECT shop_id, dday,
       CASE WHEN usd IS NOT NULL AND usd_before IS NOT NULL THEN 'kept'
            WHEN usd IS NULL THEN 'lapsed'
            WHEN turn > min(turn) OVER (PARTITION BY shop_id) THEN 'returned'
            ELSE 'new' END AS status,
       coalesce(usd, 0) AS gmv_usd,
       coalesce(usd_before, 0) AS previous_gmv_usd,
       CASE WHEN usd_before > 0 THEN gmv_usd::DOUBLE / usd_before END AS growth
FROM sales
FULL JOIN (SELECT shop_id, turn + 1 AS turn, usd AS usd_before FROM sales) USING (shop_id, turn)
JOIN past USING (turn)
