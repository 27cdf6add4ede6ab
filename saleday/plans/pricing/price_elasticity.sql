-- uses: categorised_models, dated_orders
WITH sold AS (
    SELECT item_id, model_id, business_day AS grass_date, sum(item_amount) AS pieces_sold
    FROM dated_orders
    WHERE item_amount > 0 AND is_wholesale = 0
    GROUP BY ALL
), observed AS (
    SELECT item_id, model_id, main_category, coalesce(pieces_sold, 0) AS units,
           ln(model_price) - avg(ln(model_price)) OVER series AS x,
           avg(units) OVER series AS m
    FROM categorised_models
    LEFT JOIN sold USING (item_id, model_id, grass_date)
    WHERE model_price > 0
    WINDOW series AS (PARTITION BY item_id, model_id, main_category)
    QUALIFY count(DISTINCT model_price) OVER series > 1 AND m > 0
)
SELECT main_category, count(DISTINCT (item_id, model_id)) AS variants, count(*) AS observations,
       sum(x * units) / sum(m * x * x) AS elasticity
FROM observed
GROUP BY ALL
