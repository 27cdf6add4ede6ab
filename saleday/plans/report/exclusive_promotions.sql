WITH latest AS (
    SELECT CASE WHEN regexp_full_match(trim(promotionid, ' '), '[+-]?\d+')
                THEN TRY_CAST(trim(promotionid, ' ') AS BIGINT) END AS promotion_id
    FROM exclusive_promo
    QUALIFY rank() OVER (ORDER BY ingestion_timestamp DESC) = 1
), listed AS (
    SELECT promotion_id, count(*) AS entries FROM latest WHERE promotion_id IS NOT NULL GROUP BY ALL
)
SELECT promotion_id, entries, count(order_id) AS lines,
       coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd
FROM listed
LEFT JOIN order_item_fact ON item_promotion_id = promotion_id
GROUP BY ALL
