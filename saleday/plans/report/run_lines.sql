-- uses: report_runs, campaign_control, campaign_window_days, dated_orders
-- uses: exclusive_promotions, reported_tiers=seller_tier_current, special_shop_days
SELECT run, order_id, line_no, o.shop_id, coalesce(t.seller_type, 'LT') AS seller_type,
       item_id, model_id, o.business_day, item_price_pp, rebate_amt, item_amount,
       flash::INT AS is_flash,
       (s.shop_id IS NOT NULL)::INT AS is_special,
       (o.business_day IS NOT DISTINCT FROM dday)::INT AS is_dday,
       (o.business_day IS NOT DISTINCT FROM midmonth)::INT AS is_midmonth,
       create_timestamp, order_fraction, gmv, o.gmv_usd, item_offer_id, is_wholesale,
       retail, net_price, window_days, arrived_at
FROM report_runs
JOIN campaign_control USING (campaign_date)
JOIN campaign_window_days USING (campaign_date)
JOIN dated_orders o USING (business_day)
LEFT JOIN reported_tiers t ON t.shop_id = o.shop_id
LEFT JOIN special_shop_days s ON s.shop_id = o.shop_id AND s.special_day = o.written_day
WHERE NOT is_excluded AND bundle_deal_id IS NULL AND is_add_on_sub_item = 0
  AND item_promotion_id <> ALL (SELECT promotion_id FROM exclusive_promotions)
  AND list_contains(item_ids, item_id) IS NOT false
  AND list_contains(shop_ids, o.shop_id) IS NOT false
  AND list_contains(seller_types, coalesce(t.seller_type, 'LT')) IS NOT false
