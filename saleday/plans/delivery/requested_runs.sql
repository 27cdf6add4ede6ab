-- uses: campaign_control
SELECT request_id AS run, user_email, campaign_date, requested_at AS moment,
       CASE WHEN filter_item IS NOT false THEN coalesce(item_ids, []) END AS item_ids,
       CASE WHEN filter_shop IS NOT false THEN coalesce(shop_ids, []) END AS shop_ids,
       CASE WHEN filter_seller_type IS NOT false THEN coalesce(seller_types, []) END
           AS seller_types,
       unsold_mode IS NOT DISTINCT FROM 'exclude' AS exclude_unsold,
       managed_flags
FROM report_request
WHERE user_email IS NOT NULL AND campaign_date IS NOT NULL
  AND campaign_date NOT IN (SELECT campaign_date FROM campaign_control WHERE is_ambiguous)
