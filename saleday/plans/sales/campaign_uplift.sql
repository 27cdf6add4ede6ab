-- uses: qualified_order_lines
WITH items AS (
    SELECT item_id,
           coalesce(sum(gmv_usd) FILTER (is_dday = 1), 0)::DECIMAL(28, 4) AS dday_usd,
           coalesce(sum(gmv_usd) FILTER (is_midmonth = 1), 0)::DECIMAL(28, 4) AS midmonth_usd,
           coalesce(sum(gmv_usd) FILTER (is_dday + is_midmonth = 0), 0)::DECIMAL(28, 4) AS base_usd,
           (SELECT count(DISTINCT business_day) FROM qualified_order_lines
            WHERE is_dday + is_midmonth = 0)::INT AS base_days
    FROM qualified_order_lines
    GROUP BY item_id
)
SELECT *,
       CASE WHEN base_usd > 0 THEN dday_usd::DOUBLE * base_days / base_usd END AS dday_uplift,
       CASE WHEN base_usd > 0 THEN midmonth_usd::DOUBLE * base_days / base_usd END
           AS midmonth_uplift
FROM items
