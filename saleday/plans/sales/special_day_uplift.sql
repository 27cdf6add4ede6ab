-- uses: special_shop_days, dated_orders
WITH sales AS (
    SELECT shop_id, business_day, sum(gmv_usd) AS usd FROM dated_orders GROUP BY ALL
), days AS (
    SELECT *, special_day - unnest(range(15))::INT AS business_day
    FROM special_shop_days
    WHERE special_day < DATE '2024-11-01'
)
SELECT d.shop_id, d.special_day,
       coalesce(sum(usd) FILTER (business_day = d.special_day), 0)::DECIMAL(28, 4) AS special_usd,
       (count(*) FILTER (other.shop_id IS NULL))::INT AS base_days,
       coalesce(sum(usd) FILTER (other.shop_id IS NULL), 0)::DECIMAL(28, 4) AS base_usd,
       CASE WHEN base_usd > 0 THEN special_usd::DOUBLE * base_days / base_usd END AS uplift
FROM days d
LEFT JOIN sales USING (shop_id, business_day)
LEFT JOIN special_shop_days other ON other.shop_id = d.shop_id AND other.special_day = business_day
GROUP BY d.shop_id, d.special_day
