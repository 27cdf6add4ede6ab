-- Unless a definition says otherwise, every delivery of an order line counts.
SELECT * FROM order_item_fact
