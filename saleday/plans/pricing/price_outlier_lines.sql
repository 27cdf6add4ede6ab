WITH medians AS (
    SELECT item_id, model_id, quantile_disc(item_price_pp, 0.5) AS median_price
    FROM order_item_fact
    GROUP BY ALL
    HAVING count(item_price_pp) >= 5 AND median_price > 0
)
SELECT order_id, line_no, item_id, model_id, item_price_pp, median_price,
       CASE WHEN item_price_pp > 10 * median_price::DECIMAL(28, 4) THEN 'high'
            WHEN item_price_pp < 0.1 * median_price::DECIMAL(28, 4) THEN 'low' END AS direction
FROM order_item_fact
JOIN medians USING (item_id, model_id)
WHERE direction IS NOT NULL
