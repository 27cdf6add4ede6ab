-- uses: report_runs, campaign_control, categorised_models, reported_tiers=seller_tier_current
SELECT run, item_id, model_id, shop_id, seller_type, shop_name, item_name, model_name,
       model_price, model_price_before_discount, model_rebate_amt, current_offer_price,
       CASE WHEN model_create_timestamp >= epoch(window_end + 1) + 3600
            THEN 'Yes' ELSE 'No' END AS is_new_sku,
       -- The label of each status code.
       MAP {0: 'delete', 1: 'normal', 2: 'reviewing', 3: 'banned', 4: 'invalid', 5: 'invalid',
            6: 'offensive hide', 7: 'auditing'}[item_status] AS item_status,
       model_status, item_stock, model_stock, main_category, sub_category,
       display_levels[1] AS display_level1,
       display_levels[2] AS display_level2,
       display_levels[3] AS display_level3
FROM report_runs
LEFT JOIN campaign_control USING (campaign_date)
JOIN categorised_models ON grass_date = moment::DATE - 2
LEFT JOIN reported_tiers USING (shop_id)
WHERE list_contains(item_ids, item_id) IS NOT false
  AND list_contains(shop_ids, shop_id) IS NOT false
  AND list_contains(seller_types, coalesce(seller_type, 'LT')) IS NOT false
