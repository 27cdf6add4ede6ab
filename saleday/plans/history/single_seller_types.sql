SELECT shopid AS shop_id, exec_ts, min(seller_tier_lv2) AS seller_type
FROM seller_tier
WHERE shopid IS NOT NULL AND seller_tier_lv2 IS NOT NULL
GROUP BY ALL
