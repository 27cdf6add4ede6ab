-- uses: current_models, dated_orders
WITH launches AS (
    SELECT item_id, model_id,
           make_timestamp((model_create_timestamp - 3600) * 1000000)::DATE AS launch_day,
           launch_day - (isodow(launch_day) - 1)::INT AS launch_week,
           count(*) OVER (PARTITION BY launch_week) AS cohort_variants
    FROM current_models
    WHERE launch_day >= DATE '2024-08-01'
)
SELECT launch_week, ((business_day - launch_day) // 7)::INT AS age_weeks, cohort_variants,
       count(DISTINCT (item_id, model_id)) AS selling_variants,
       count(*) AS lines,
       coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd
FROM launches
JOIN dated_orders USING (item_id, model_id)
WHERE business_day >= launch_day
GROUP BY ALL
