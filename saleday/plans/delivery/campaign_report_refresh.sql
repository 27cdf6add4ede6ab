-- uses: report_runs=old_and_new_runs, run_lines=lines_arrived_in_time, run_report
WITH exact AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^avg_|_orders$|^item_daily_'))
    FROM run_report
), counted AS (
    SELECT * EXCLUDE (run),
           count(*) FILTER (run = 'old') AS was,
           count(*) FILTER (run = 'new') AS now
    FROM exact
    GROUP BY ALL
)
SELECT item_id, model_id,
       CASE WHEN sum(was) = 0 THEN 'insert' WHEN sum(now) = 0 THEN 'delete' ELSE 'update' END
           AS action,
       sum(was)::BIGINT AS old_rows,
       sum(now)::BIGINT AS new_rows
FROM counted
GROUP BY item_id, model_id
HAVING bool_or(was <> now)
