-- uses: dated_orders, campaign_window_days, exclusive_promotions
WITH judged AS (
    SELECT shop_id, o.gmv_usd,
           CASE WHEN is_excluded IS NULL THEN 'outside_window'
                WHEN is_excluded THEN 'excluded_day'
                WHEN bundle_deal_id IS NOT NULL THEN 'bundle'
                WHEN is_add_on_sub_item IS DISTINCT FROM 0 THEN 'add_on'
                WHEN promotion_id IS NOT NULL THEN 'exclusive_promotion'
                WHEN item_promotion_id IS NULL AND EXISTS (FROM exclusive_promotions)
                    THEN 'unknown_promotion'
                ELSE 'kept' END AS outcome
    FROM dated_orders o
    LEFT JOIN campaign_window_days d
           ON d.business_day = o.business_day AND campaign_date = DATE '2024-11-11'
    LEFT JOIN exclusive_promotions ON promotion_id = item_promotion_id
)
SELECT shop_id, outcome, count(*) AS lines, coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd
FROM judged
GROUP BY ALL
