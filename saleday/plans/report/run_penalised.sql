-- uses: report_runs, dated_penalties
WITH clocks AS (
    SELECT run, moment::DATE AS today,
           today - if(moment::TIME >= '11:30:00' AND moment::TIME < '23:30:00', 1, 2) AS cutoff
    FROM report_runs
)
SELECT run, shop_id,
       bool_or(ends_last AND from_day <> to_day AND today BETWEEN first_day AND last_day)
           AS by_range,
       bool_or(from_day = cutoff AND to_day = cutoff) AS by_single_day
FROM clocks
JOIN dated_penalties ON first_day <= today AND is_readable
GROUP BY ALL
HAVING by_range OR by_single_day
