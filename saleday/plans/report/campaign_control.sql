SELECT *,
       (window_end - window_start + 1)::INT AS window_days,
       count(*) OVER (PARTITION BY campaign_date) > 1 AS is_ambiguous
FROM (
    SELECT DISTINCT
           CASE WHEN regexp_full_match(trim(grass_date, ' '), '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(trim(grass_date, ' ') AS DATE) END AS campaign_date,
           CASE WHEN regexp_full_match(trim(deals_start_date, ' '), '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(trim(deals_start_date, ' ') AS DATE) END AS window_start,
           CASE WHEN regexp_full_match(trim(deals_end_date, ' '), '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(trim(deals_end_date, ' ') AS DATE) END AS window_end,
           exclude_date,
           CASE WHEN regexp_full_match(trim(is_dday, ' '), '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(trim(is_dday, ' ') AS DATE) END AS dday,
           CASE WHEN regexp_full_match(trim(is_midmonth, ' '), '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(trim(is_midmonth, ' ') AS DATE) END AS midmonth
    FROM campaign_calendar
    QUALIFY rank() OVER (ORDER BY ingestion_timestamp DESC) = 1
)
WHERE campaign_date IS NOT NULL
