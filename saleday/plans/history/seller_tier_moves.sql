-- uses: single_seller_types
WITH steps AS (
    SELECT exec_ts AS later_run, lag(exec_ts) OVER (ORDER BY exec_ts) AS earlier_run
    FROM (SELECT DISTINCT exec_ts FROM seller_tier)
    QUALIFY earlier_run IS NOT NULL
)
SELECT later_run AS exec_ts, a.seller_type AS from_type, b.seller_type AS to_type, count(*) AS shops
FROM (FROM single_seller_types JOIN steps ON exec_ts = earlier_run) a
FULL JOIN (FROM single_seller_types JOIN steps ON exec_ts = later_run) b USING (later_run, shop_id)
GROUP BY ALL
