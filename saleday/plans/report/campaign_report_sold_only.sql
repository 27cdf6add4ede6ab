-- uses: report_runs=sold_only_run, run_report
SELECT * EXCLUDE (run) FROM run_report
