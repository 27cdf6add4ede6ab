-- uses: default_run=report_runs
SELECT * REPLACE ('new' AS run) FROM default_run
UNION ALL
SELECT * REPLACE ('old' AS run, moment - INTERVAL 1 DAY AS moment) FROM default_run
