-- uses: dated_orders, special_shop_days
SELECT business_day,
       count(*) AS lines,
       count(*) FILTER (written_day IS NULL) AS unreadable_lines,
       count(*) FILTER (written_day <> business_day) AS other_day_lines,
       count(*) FILTER (w.shop_id IS NOT NULL AND b.shop_id IS NULL) AS special_gained,
       count(*) FILTER (b.shop_id IS NOT NULL AND w.shop_id IS NULL) AS special_lost
FROM dated_orders o
LEFT JOIN special_shop_days w ON w.shop_id = o.shop_id AND w.special_day = written_day
LEFT JOIN special_shop_days b ON b.shop_id = o.shop_id AND b.special_day = business_day
GROUP BY ALL
