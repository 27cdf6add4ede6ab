-- uses: run_prices, run_performance, run_unsold
SELECT run, shop_id, seller_type, item_id, model_id,
       if(has_other_sales IS NULL, COLUMNS('.*_(?:flash|orders|usd|qty)$'), 0) AS '\0'
FROM (
    SELECT * FROM run_prices JOIN run_performance USING (run, item_id, model_id)
    UNION ALL BY NAME
    SELECT * FROM run_unsold
)
