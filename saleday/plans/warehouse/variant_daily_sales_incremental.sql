-- uses: dated_orders
SELECT business_day, item_id, model_id,
       count(*) AS lines,
       coalesce(sum(order_fraction), 0) AS orders,
       coalesce(sum(item_amount), 0)::BIGINT AS quantity,
       coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd,
       count(DISTINCT arrived_at < TIMESTAMP '2024-10-11 02:00:00') = 2 AS is_restated
FROM dated_orders
GROUP BY ALL
