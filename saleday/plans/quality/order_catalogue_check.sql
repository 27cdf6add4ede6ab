-- uses: dated_orders
SELECT o.shop_id, business_day,
       count(*) AS lines,
       count(*) - count(grass_date) AS unlisted_lines,
       count(grass_date) FILTER (model_status IS DISTINCT FROM 1) AS inactive_lines,
       count(*) FILTER (m.shop_id <> o.shop_id) AS other_shop_lines,
       count(*) FILTER (item_price_pp > model_price_before_discount) AS above_list_lines
FROM dated_orders o
LEFT JOIN model_dim m
       ON grass_date = business_day AND m.item_id = o.item_id AND m.model_id = o.model_id
WHERE business_day IN (SELECT grass_date FROM model_dim)
GROUP BY ALL
