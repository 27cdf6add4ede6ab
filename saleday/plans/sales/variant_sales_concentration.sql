WITH sales AS (
    SELECT item_id, model_id, sum(gmv_usd)::DECIMAL(28, 4) AS gmv_usd
    FROM order_item_fact
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER best_first AS place, sum(gmv_usd) OVER best_first AS running,
           sum(gmv_usd) OVER () AS whole
    FROM sales
    WHERE gmv_usd > 0
    WINDOW best_first AS (ORDER BY gmv_usd DESC, item_id, model_id)
)
SELECT item_id, model_id, gmv_usd, place, running::DOUBLE / whole AS running_share,
       CASE WHEN running - gmv_usd < 0.8 * whole THEN 'A'
            WHEN running - gmv_usd < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
