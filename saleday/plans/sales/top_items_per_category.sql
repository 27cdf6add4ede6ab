-- uses: dated_orders, ddays, current_models
WITH items AS (
    SELECT dday, main_category, item_id, coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd,
           coalesce(sum(item_amount), 0)::BIGINT AS quantity
    FROM dated_orders
    JOIN ddays ON dday = business_day
    LEFT JOIN current_models USING (item_id, model_id)
    GROUP BY ALL
)
SELECT dday, main_category,
       (rank() OVER (PARTITION BY dday, main_category ORDER BY gmv_usd DESC, item_id))::INT
           AS place,
       item_id, gmv_usd, quantity
FROM items
QUALIFY place <= 20
