-- uses: dated_penalties
SELECT shop_id, first_day + elapsed::INT AS penalty_day, count(*) AS penalties,
       bool_or(ends_last AND from_day <> to_day) AS seen_by_range
FROM (SELECT *, unnest(generate_series(0, last_day - first_day)) AS elapsed
      FROM dated_penalties WHERE is_readable)
WHERE penalty_day <= DATE '2024-11-01'
GROUP BY ALL
