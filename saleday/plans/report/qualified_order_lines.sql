-- uses: run_lines
SELECT * EXCLUDE (run, retail, net_price, window_days, arrived_at) FROM run_lines
