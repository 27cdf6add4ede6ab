SELECT DISTINCT order_id, line_no, shop_id, item_id, model_id, create_timestamp, item_amount,
       gmv, gmv_usd, arrived_at
FROM order_item_fact
QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY order_id, line_no)
