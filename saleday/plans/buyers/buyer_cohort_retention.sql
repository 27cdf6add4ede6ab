-- uses: buyers_lines, ddays
WITH members AS (
    SELECT DISTINCT ON (buyer_id) buyer_id, date_trunc('week', business_day)::DATE AS cohort_week,
           CASE WHEN bool_or(is_exclusive) OVER (PARTITION BY order_id) THEN 'exclusive'
                WHEN business_day IN (FROM ddays) THEN 'dday' ELSE 'ordinary' END AS won_by
    FROM buyers_lines
    ORDER BY create_timestamp, order_id, line_no
), ages AS (
    SELECT *, unnest(generate_series(
                  ((SELECT max(business_day) FROM buyers_lines) - cohort_week) // 7
              ))::INT AS age_weeks
    FROM (SELECT cohort_week, won_by, count(*) AS cohort_buyers FROM members GROUP BY ALL)
), aged_lines AS (
    SELECT *, (business_day - cohort_week) // 7 AS age_weeks
    FROM buyers_lines JOIN members USING (buyer_id)
), weeks AS (
    SELECT cohort_week, won_by, ages.age_weeks, cohort_buyers,
           count(DISTINCT buyer_id) AS active_buyers, count(DISTINCT order_id) AS orders,
           coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd
    FROM ages LEFT JOIN aged_lines USING (cohort_week, won_by, age_weeks)
    GROUP BY ALL
)
SELECT *, sum(gmv_usd) OVER (PARTITION BY cohort_week, won_by ORDER BY age_weeks) / cohort_buyers
              AS running_usd_per_buyer
FROM weeks
