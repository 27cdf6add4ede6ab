SELECT shopid AS shop_id,
       CASE WHEN regexp_full_match(trim(start_date, ' '), '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(trim(start_date, ' ') AS DATE) END AS from_day,
       CASE WHEN regexp_full_match(trim(end_date, ' '), '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(trim(end_date, ' ') AS DATE) END AS to_day,
       from_day IS NOT NULL AND to_day IS NOT NULL AS is_readable,
       least(from_day, to_day) AS first_day,
       greatest(from_day, to_day) AS last_day,
       end_date = max(end_date) OVER (PARTITION BY shopid) AS ends_last
FROM shop_penalty
WHERE shopid IS NOT NULL
