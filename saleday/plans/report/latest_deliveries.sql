SELECT DISTINCT ON (order_id, line_no) * FROM order_item_fact ORDER BY arrived_at DESC
