-- uses: run_totals
SELECT * EXCLUDE (run) FROM run_totals
