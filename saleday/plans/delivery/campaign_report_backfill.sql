-- uses: report_runs=calendar_runs, run_report
SELECT campaign_date, main_category,
       count(*) AS report_rows,
       count(DISTINCT (item_id, model_id)) AS variants,
       count(*) FILTER (is_new_sku = 'Yes') AS new_sku_rows,
       sum(dday_qty)::BIGINT AS dday_qty,
       sum(total_gmv_usd)::DECIMAL(28, 4) AS total_gmv_usd
FROM run_report
GROUP BY ALL
