-- uses: run_lines
SELECT run, item_id,
       sum(order_fraction) AS item_orders,
       sum(gmv_usd)::DECIMAL(28, 4) AS item_gmv_usd,
       item_orders / window_days AS item_daily_orders,
       sum(gmv)::DOUBLE / window_days AS item_daily_gmv_local,
       item_gmv_usd::DOUBLE / window_days AS item_daily_gmv_usd
FROM run_lines
GROUP BY run, item_id, window_days
