WITH typed AS (
    SELECT dense_rank() OVER (ORDER BY ingestion_timestamp) AS upload,
           ingestion_timestamp AS loaded_at,
           CASE WHEN regexp_full_match(trim(shopid, ' '), '[+-]?\d+')
                THEN TRY_CAST(trim(shopid, ' ') AS BIGINT) END AS shop_id,
           main_category
    FROM managed_seller
), now AS (
    SELECT upload, shop_id, main_category FROM typed
    WHERE shop_id IS NOT NULL AND main_category IS NOT NULL
), was AS (
    SELECT upload + 1 AS upload, shop_id, main_category FROM now
)
SELECT loaded_at, shop_id, main_category, change_type
FROM (
    SELECT *, 'added' AS change_type FROM (FROM now EXCEPT FROM was)
    UNION ALL
    SELECT *, 'removed' FROM (FROM was EXCEPT FROM now)
)
JOIN (SELECT DISTINCT upload, loaded_at FROM typed) USING (upload)
