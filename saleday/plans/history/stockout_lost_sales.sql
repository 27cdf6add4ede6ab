-- uses: counted_deliveries=latest_deliveries, dated_orders
WITH states AS (
    SELECT item_id, model_id, grass_date AS day, model_status, model_stock FROM model_dim
    UNION ALL
    SELECT item_id, model_id, grass_date, model_status, model_stock
    FROM model_history ANTI JOIN model_dim USING (item_id, model_id, grass_date)
), sales AS (
    SELECT item_id, model_id, business_day AS day, sum(gmv_usd) AS usd FROM dated_orders GROUP BY ALL
), platform AS (
    SELECT day, sum(usd) AS platform_usd FROM sales GROUP BY ALL
), spells AS (
    SELECT item_id, model_id, min(day) AS first_day, max(day) AS last_day
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY item_id, model_id ORDER BY day))::INT AS run
          FROM states WHERE model_status = 1 AND model_stock <= 0)
    GROUP BY item_id, model_id, run
), around AS (
    SELECT *, model_status = 1 AND model_stock > 0 AND first_day - day BETWEEN 1 AND 28 AS is_base
    FROM spells
    JOIN states USING (item_id, model_id)
    LEFT JOIN sales USING (item_id, model_id, day)
    LEFT JOIN platform USING (day)
)
SELECT item_id, model_id, first_day, last_day,
       count(*) FILTER (day = last_day + 1 AND model_stock > 0) > 0 AS is_restocked,
       (count(*) FILTER (is_base))::INT AS base_days,
       coalesce(sum(usd) FILTER (is_base), 0)::DECIMAL(28, 4) AS base_usd,
       base_usd::DOUBLE * coalesce(sum(platform_usd) FILTER (day > first_day AND day <= last_day), 0)
           / nullif(greatest(sum(platform_usd) FILTER (is_base), 0), 0) AS lost_usd
FROM around
GROUP BY item_id, model_id, first_day, last_day
