-- uses: current_models, current_grants, seller_tier_current
WITH seen AS (
    SELECT DISTINCT email, item_id, model_id, shop_id
    FROM current_models
    LEFT JOIN seller_tier_current USING (shop_id)
    JOIN current_grants ON category IN ('Overall Platform', main_category, access_bucket)
), sales AS (
    SELECT item_id, model_id, sum(gmv_usd) AS gmv_usd FROM order_item_fact GROUP BY ALL
)
SELECT email, count(item_id) AS variants, count(DISTINCT shop_id) AS shops,
       coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd
FROM (SELECT DISTINCT email FROM current_grants WHERE email IS NOT NULL)
LEFT JOIN seen USING (email)
LEFT JOIN sales USING (item_id, model_id)
GROUP BY ALL
