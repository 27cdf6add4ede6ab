-- uses: report_runs=managed_seller_run, run_report
SELECT * EXCLUDE (run) FROM run_report
