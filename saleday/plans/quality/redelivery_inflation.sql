WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id, order_id, line_no ORDER BY arrived_at DESC)
                  AS recency
    FROM order_item_fact
)
SELECT shop_id,
       count(*) AS deliveries,
       count(*) FILTER (recency = 1) AS lines,
       coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS counted_usd,
       coalesce(sum(gmv_usd) FILTER (recency = 1), 0)::DECIMAL(28, 4) AS true_usd,
       CASE WHEN true_usd > 0 THEN counted_usd::DOUBLE / true_usd END AS inflation
FROM numbered
GROUP BY shop_id
HAVING max(recency) > 1
