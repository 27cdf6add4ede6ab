-- uses: current_models, current_grants, seller_tier_current
WITH held AS (
    SELECT category FROM current_grants WHERE email = 'mixed@staff.example'
), counted AS (
    SELECT item_id, model_id, shop_id, main_category,
           (SELECT count(*) FROM held
            WHERE category IN ('Overall Platform', v.main_category))::INT AS category_grants,
           (SELECT count(*) FROM seller_tier_current t JOIN held ON category = access_bucket
            WHERE t.shop_id = v.shop_id)::INT AS bucket_grants,
           (SELECT count(*) FROM seller_tier_current t WHERE t.shop_id = v.shop_id)::INT AS tiers
    FROM current_models v
)
SELECT * EXCLUDE (tiers),
       if(category_grants > 0, category_grants * greatest(tiers, 1), bucket_grants) AS copies
FROM counted
WHERE copies > 0
