SELECT DISTINCT
       shopid AS shop_id,
       seller_tier_lv2 AS seller_type,
       CASE WHEN contains(seller_type, 'CB') THEN 'CB'
            WHEN contains(seller_type, 'MT-') THEN 'MT'
            ELSE seller_type END AS access_bucket
FROM seller_tier
QUALIFY rank() OVER (ORDER BY exec_ts DESC) = 1
