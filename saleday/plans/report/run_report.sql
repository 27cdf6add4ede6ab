-- uses: run_variants, run_catalogue, run_item_averages, run_totals, run_penalised
-- uses: managed_shop_categories, current_grants, seller_tier_current
WITH figures AS (
    SELECT run, shop_id, seller_type, item_id, model_id,
           coalesce(COLUMNS('.*_(?:flash|orders|usd|qty)$'), 0) AS '\0'
    FROM run_variants
), paired AS (
    SELECT f.run, shop_name, item_name, model_name, f.shop_id, f.seller_type,
           c.main_category, sub_category, f.* EXCLUDE (run, shop_id, seller_type),
           is_new_sku, current_offer_price, item_stock, model_stock, item_status, model_status,
           coalesce(m.shop_id IS NOT NULL OR (s.is_official_shop = 1 AND s.status = 1), false)::INT
               AS is_official_or_managed,
           (p.shop_id IS NOT NULL)::INT AS is_penalised,
           i.* EXCLUDE (run, item_id),
           coalesce(COLUMNS('^total_.*'), 0) AS '\0',
           display_level1, display_level2, display_level3, campaign_date,
           (SELECT count(*) FROM current_grants
            WHERE email = user_email AND category IN ('Overall Platform', c.main_category))
               AS category_grants,
           (SELECT count(*) FROM seller_tier_current t
            JOIN current_grants ON category = access_bucket
            WHERE email = user_email AND t.shop_id = f.shop_id) AS bucket_grants,
           (SELECT count(*) FROM seller_tier_current t WHERE t.shop_id = f.shop_id) AS tiers
    FROM figures f
    JOIN report_runs USING (run)
    JOIN run_catalogue c USING (run, item_id, model_id)
    LEFT JOIN run_totals USING (run, item_id, model_id)
    LEFT JOIN run_item_averages i USING (run, item_id)
    LEFT JOIN run_penalised p ON p.run = f.run AND p.shop_id = f.shop_id
    LEFT JOIN managed_shop_categories m
           ON m.shop_id = f.shop_id AND m.main_category = c.main_category
    LEFT JOIN shop_dim s ON s.shop_id = f.shop_id AND s.grass_date = moment::DATE - 1
    WHERE list_contains(managed_flags, is_official_or_managed)
)
SELECT * EXCLUDE (category_grants, bucket_grants, tiers, copy_no)
FROM (
    SELECT *, unnest(range(
        if(category_grants > 0, category_grants * greatest(tiers, 1), bucket_grants)
    )) AS copy_no
    FROM paired
)
