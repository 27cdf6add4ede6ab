WITH entries AS (
    SELECT ingestion_timestamp AS loaded_at,
           CASE WHEN regexp_full_match(trim(promotionid, ' '), '[+-]?\d+')
                THEN TRY_CAST(trim(promotionid, ' ') AS BIGINT) END AS id
    FROM exclusive_promo
), loads AS (
    SELECT loaded_at, count(*) - count(id) AS unreadable_entries FROM entries GROUP BY ALL
), tested AS (
    SELECT loads.*, gmv_usd,
           item_promotion_id NOT IN (SELECT id FROM entries e WHERE e.loaded_at = loads.loaded_at)
               AS strictly,
           order_id IS NOT NULL AND item_promotion_id NOT IN (
               SELECT id FROM entries e WHERE e.loaded_at = loads.loaded_at AND id IS NOT NULL
           ) AS leniently
    FROM loads
    LEFT JOIN order_item_fact ON true
)
SELECT loaded_at, unreadable_entries,
       count(*) FILTER (strictly) AS strict_lines,
       count(*) FILTER (leniently) AS lenient_lines,
       coalesce(sum(gmv_usd) FILTER (strictly), 0)::DECIMAL(28, 4) AS strict_gmv_usd,
       coalesce(sum(gmv_usd) FILTER (leniently), 0)::DECIMAL(28, 4) AS lenient_gmv_usd
FROM tested
GROUP BY ALL
