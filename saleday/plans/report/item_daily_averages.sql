-- uses: run_item_averages
SELECT * EXCLUDE (run) FROM run_item_averages
