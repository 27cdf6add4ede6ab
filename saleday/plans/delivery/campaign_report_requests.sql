-- uses: report_runs=requested_runs, run_report
SELECT request_id,
       if(request_id IN (SELECT run FROM report_runs), 'ok', 'rejected') AS status,
       count(run) AS report_rows,
       count(*) FILTER (is_penalised = 1) AS penalised_rows,
       coalesce(sum(total_gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd
FROM report_request
LEFT JOIN run_report ON run = request_id
GROUP BY request_id
