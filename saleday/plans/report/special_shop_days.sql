WITH latest AS (
    SELECT trim(shopid, ' ') AS id_text,
           CASE WHEN regexp_full_match(trim(sbd_date, ' '), '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(trim(sbd_date, ' ') AS DATE) END AS special_day
    FROM special_day_list
    QUALIFY rank() OVER (ORDER BY ingestion_timestamp DESC) = 1
)
SELECT DISTINCT TRY_CAST(round(TRY_CAST(id_text AS DOUBLE)) AS BIGINT) AS shop_id, special_day
FROM latest
WHERE regexp_full_match(id_text, '[0-9eE.+-]+') AND shop_id IS NOT NULL AND special_day IS NOT NULL
