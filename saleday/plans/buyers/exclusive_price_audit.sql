-- uses: buyers_lines
WITH placed AS (
    SELECT order_id, buyer_id, min(create_timestamp) AS ordered_at,
           count(*) FILTER (is_exclusive) AS exclusive_lines,
           coalesce(sum(gmv_usd) FILTER (is_exclusive), 0)::DECIMAL(28, 4) AS exclusive_usd
    FROM buyers_lines
    GROUP BY ALL
)
SELECT order_id, buyer_id, ordered_at,
       first_value(order_id) OVER earlier AS first_order_id,
       count(*) OVER earlier AS earlier_orders,
       count(nullif(exclusive_lines, 0)) OVER earlier AS earlier_exclusive_orders,
       exclusive_lines, exclusive_usd
FROM placed
WINDOW earlier AS (
    PARTITION BY buyer_id ORDER BY ordered_at, order_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY exclusive_lines > 0 AND earlier_orders > 0
