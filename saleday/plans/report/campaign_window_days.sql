-- uses: campaign_control, dated_orders
SELECT campaign_date,
       business_day,
       exclude_date IS NULL OR (exclude_date <> '' AND list_bool_or(
           [contains(business_day::VARCHAR, piece) FOR piece IN string_split(exclude_date, ',')]
       )) AS is_excluded,
       count(*) AS lines,
       coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd
FROM campaign_control
JOIN dated_orders ON business_day BETWEEN window_start AND window_end
WHERE NOT is_ambiguous
GROUP BY campaign_date, business_day, exclude_date
