-- uses: run_lines
SELECT run, item_id, model_id,
       sum(order_fraction) AS total_orders,
       sum(gmv_usd)::DECIMAL(28, 4) AS total_gmv_usd,
       sum(gmv)::DECIMAL(28, 4) AS total_gmv_local
FROM run_lines
GROUP BY ALL
