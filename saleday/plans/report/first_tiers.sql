-- uses: seller_tier_current
SELECT shop_id, min(seller_type) AS seller_type FROM seller_tier_current GROUP BY ALL
