-- uses: dated_orders, ddays, current_models
WITH sold AS (
    SELECT dday, main_category, hour(business_time) AS business_hour, order_id, gmv_usd
    FROM dated_orders
    JOIN ddays ON dday = business_day
    LEFT JOIN current_models USING (item_id, model_id)
), all_hours AS (
    SELECT *, unnest(range(24)) AS business_hour
    FROM (SELECT DISTINCT dday, main_category FROM sold)
), hourly AS (
    SELECT dday, main_category, business_hour::INT AS business_hour, count(order_id) AS lines,
           coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd
    FROM (FROM sold UNION ALL BY NAME FROM all_hours)
    GROUP BY ALL
)
SELECT *,
       (sum(gmv_usd) OVER (whole_day ORDER BY business_hour))::DECIMAL(28, 4) AS running_gmv_usd,
       running_gmv_usd::DOUBLE / nullif(sum(gmv_usd) OVER whole_day, 0) AS running_share
FROM hourly
WINDOW whole_day AS (PARTITION BY dday, main_category)
