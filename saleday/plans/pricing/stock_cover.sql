-- uses: current_models, dated_orders, ddays
SELECT item_id, model_id, m.shop_id, model_stock,
       coalesce(sum(item_amount) FILTER (
           business_day BETWEEN DATE '2024-10-03' AND DATE '2024-10-30'
       ), 0)::BIGINT AS recent_units,
       coalesce(sum(item_amount) FILTER (
           business_day = (SELECT max(dday) FROM ddays WHERE dday <= DATE '2024-10-30')
       ), 0)::BIGINT AS dday_units,
       model_stock * 28 / nullif(recent_units, 0) AS cover_days,
       if(dday_units < model_stock, 0, dday_units - model_stock) AS shortfall
FROM current_models m
LEFT JOIN (FROM dated_orders WHERE item_amount > 0) USING (item_id, model_id)
WHERE model_status = 1
GROUP BY item_id, model_id, m.shop_id, model_stock
