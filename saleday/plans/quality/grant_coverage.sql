-- uses: current_models, current_grants, seller_tier_current
WITH revealed AS (
    SELECT grant_name, count(DISTINCT (item_id, model_id)) AS variants
    FROM (
        SELECT *, unnest(['Overall Platform', main_category, access_bucket]) AS grant_name
        FROM current_models
        LEFT JOIN seller_tier_current USING (shop_id)
    )
    GROUP BY ALL
), held AS (
    SELECT category AS grant_name, count(*) AS holders
    FROM current_grants
    WHERE email IS NOT NULL
    GROUP BY ALL
)
SELECT grant_name, coalesce(holders, 0) AS holders, coalesce(variants, 0) AS variants,
       CASE WHEN revealed.variants IS NULL THEN 'matches_nothing'
            WHEN held.holders IS NULL THEN 'unassigned' ELSE 'ok' END AS status
FROM revealed
FULL JOIN held USING (grant_name)
WHERE grant_name IS NOT NULL
