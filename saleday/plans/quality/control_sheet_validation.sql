WITH checked (source, column_name, kind, raw_value) AS (
    SELECT 'exclusive_promo', 'promotionid', 'id', promotionid FROM exclusive_promo
    UNION ALL SELECT 'managed_seller', 'shopid', 'id', shopid FROM managed_seller
    UNION ALL SELECT 'special_day_list', 'shopid', 'number', shopid FROM special_day_list
    UNION ALL SELECT 'special_day_list', 'sbd_date', 'date', sbd_date FROM special_day_list
    UNION ALL
    SELECT 'shop_penalty', name, 'date', cell
    FROM shop_penalty UNPIVOT INCLUDE NULLS (cell FOR name IN (start_date, end_date))
    UNION ALL
    SELECT 'campaign_calendar', name, 'date', cell
    FROM campaign_calendar UNPIVOT INCLUDE NULLS (
        cell FOR name IN (grass_date, deals_start_date, deals_end_date, is_dday, is_midmonth)
    )
)
SELECT source, column_name, raw_value, count(*) AS cells
FROM (SELECT *, trim(raw_value, ' ') AS cell FROM checked)
WHERE CASE kind
      WHEN 'id' THEN regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
      WHEN 'date' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                       AND TRY_CAST(cell AS DATE) IS NOT NULL
      ELSE regexp_full_match(cell, '[0-9eE.+-]+')
           AND TRY_CAST(TRY_CAST(cell AS DOUBLE) AS BIGINT) IS NOT NULL
      END IS NOT true
GROUP BY ALL
