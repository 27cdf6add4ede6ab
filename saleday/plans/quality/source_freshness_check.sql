WITH present (source, loaded_at, row_count, distinct_rows) AS (
    SELECT 'campaign_calendar', ingestion_timestamp, count(*), count(DISTINCT t)
    FROM campaign_calendar t GROUP BY 2
    UNION ALL SELECT 'exclusive_promo', ingestion_timestamp, count(*), count(DISTINCT t)
    FROM exclusive_promo t GROUP BY 2
    UNION ALL SELECT 'managed_seller', ingestion_timestamp, count(*), count(DISTINCT t)
    FROM managed_seller t GROUP BY 2
    UNION ALL SELECT 'special_day_list', ingestion_timestamp, count(*), count(DISTINCT t)
    FROM special_day_list t GROUP BY 2
    UNION ALL SELECT 'staff_access', ingestion_timestamp, count(*), count(DISTINCT t)
    FROM staff_access t GROUP BY 2
    UNION ALL SELECT 'seller_tier', exec_ts, count(*), count(DISTINCT t)
    FROM seller_tier t GROUP BY 2
    UNION ALL SELECT 'model_dim', grass_date::TIMESTAMP, count(*), count(DISTINCT t)
    FROM model_dim t GROUP BY 2
    UNION ALL SELECT 'shop_dim', grass_date::TIMESTAMP, count(*), count(DISTINCT t)
    FROM shop_dim t GROUP BY 2
), wanted (source, loaded_at, is_wanted) AS (
    VALUES ('model_dim', TIMESTAMP '2024-10-30', true), ('shop_dim', TIMESTAMP '2024-10-31', true)
), loads AS (
    SELECT * FROM present FULL JOIN wanted USING (source, loaded_at)
), compared AS (
    SELECT source, loaded_at,
           CASE WHEN source IN (SELECT source FROM wanted) THEN is_wanted IS NOT NULL
                ELSE loaded_at = max(loaded_at) OVER (PARTITION BY source) END AS is_used,
           coalesce(row_count, 0) AS row_count,
           coalesce(distinct_rows, 0) AS distinct_rows,
           (SELECT coalesce(arg_max(p.row_count, p.loaded_at), 0) FROM present p
            WHERE p.source = loads.source AND p.loaded_at < loads.loaded_at) AS previous_rows
    FROM loads
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < previous_rows / 2 THEN 'shrunk'
               ELSE 'ok' END AS status
FROM compared
