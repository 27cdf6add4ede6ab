-- uses: dated_penalties, dated_orders
WITH days AS (
    SELECT shop_id, first_day + elapsed::INT AS business_day, count(*) FILTER (elapsed = 0) AS begun
    FROM (SELECT *, unnest(generate_series(0, last_day - first_day)) AS elapsed
          FROM dated_penalties WHERE is_readable)
    GROUP BY ALL
), numbered AS (
    SELECT *, business_day - (rank() OVER (PARTITION BY shop_id ORDER BY business_day))::INT AS run
    FROM days
), sales AS (
    SELECT shop_id, business_day, count(*) AS lines, sum(gmv_usd) AS gmv_usd
    FROM dated_orders
    GROUP BY ALL
)
SELECT shop_id, min(business_day) AS period_start, max(business_day) AS period_end,
       sum(begun)::BIGINT AS penalties,
       coalesce(sum(lines), 0)::BIGINT AS lines,
       coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd
FROM numbered
LEFT JOIN sales USING (shop_id, business_day)
GROUP BY shop_id, run
