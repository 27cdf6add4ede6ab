WITH latest AS (
    SELECT CASE WHEN regexp_full_match(trim(shopid, ' '), '[+-]?\d+')
                THEN TRY_CAST(trim(shopid, ' ') AS BIGINT) END AS shop_id,
           main_category
    FROM managed_seller
    QUALIFY rank() OVER (ORDER BY ingestion_timestamp DESC) = 1
)
SELECT DISTINCT * FROM latest WHERE shop_id IS NOT NULL AND main_category IS NOT NULL
