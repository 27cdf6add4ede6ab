-- uses: seller_tier_current, qualified_order_lines, order_line_exclusion_funnel
WITH shops AS (
    SELECT shop_id, count(*)::INT AS tiers,
           string_agg(seller_type, ',' ORDER BY seller_type) AS seller_types
    FROM seller_tier_current
    WHERE shop_id IS NOT NULL
    GROUP BY ALL
    HAVING tiers > 1
), reported AS (
    SELECT shop_id, count(*) AS lines, sum(gmv_usd) AS gmv_usd
    FROM qualified_order_lines
    GROUP BY ALL
)
SELECT shops.*,
       coalesce(r.lines, 0) AS reported_lines,
       coalesce(k.lines, 0) AS true_lines,
       coalesce(r.gmv_usd, 0)::DECIMAL(28, 4) AS reported_gmv_usd,
       coalesce(k.gmv_usd, 0) AS true_gmv_usd
FROM shops
LEFT JOIN reported r USING (shop_id)
LEFT JOIN (FROM order_line_exclusion_funnel WHERE outcome = 'kept') k USING (shop_id)
