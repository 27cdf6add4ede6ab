-- uses: dated_orders
WITH lows AS (
    SELECT item_id, model_id, business_day, min(item_price_pp) AS day_low
    FROM dated_orders
    WHERE item_price_pp > 0
    GROUP BY ALL
)
SELECT d.*, min(p.day_low) AS prior_low, count(p.day_low)::INT AS prior_selling_days,
       coalesce(bool_and(d.day_low < p.day_low), false) AS is_new_low
FROM lows d
LEFT JOIN lows p ON p.item_id = d.item_id AND p.model_id = d.model_id
                AND p.business_day BETWEEN d.business_day - 30 AND d.business_day - 1
GROUP BY ALL
