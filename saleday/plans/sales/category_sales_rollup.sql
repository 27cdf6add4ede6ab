-- uses: qualified_order_lines, current_models
SELECT (2 - grouping(main_category) - grouping(sub_category))::INT AS depth,
       main_category, sub_category,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT l.shop_id) AS shops,
       count(DISTINCT (item_id, model_id)) AS variants,
       coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd,
       coalesce(sum(gmv_usd) FILTER (is_dday = 1), 0)::DECIMAL(28, 4) AS dday_gmv_usd
FROM qualified_order_lines l
LEFT JOIN current_models USING (item_id, model_id)
GROUP BY ROLLUP (main_category, sub_category)
HAVING count(*) > 0
