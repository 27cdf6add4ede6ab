-- uses: run_catalogue, run_prices, run_totals
SELECT c.run, c.shop_id, c.seller_type, c.item_id, c.model_id,
       t.item_id IS NOT NULL AS has_other_sales
FROM run_catalogue c
JOIN report_runs USING (run)
ANTI JOIN run_prices USING (run, item_id, model_id)
LEFT JOIN run_totals t USING (run, item_id, model_id)
WHERE model_status = 1 AND NOT exclude_unsold
