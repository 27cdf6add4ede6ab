-- uses: run_report
SELECT * EXCLUDE (run) FROM run_report
