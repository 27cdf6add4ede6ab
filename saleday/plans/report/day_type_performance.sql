-- uses: run_performance
SELECT * EXCLUDE (run) FROM run_performance
