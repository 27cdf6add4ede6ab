SELECT item_id, model_id, format('{}{}', item_id, model_id) AS text_key,
       (count(*) OVER (PARTITION BY text_key))::INT AS sharing_variants,
       sold IS NOT NULL AS has_sales,
       listed IS NOT NULL AS in_catalogue
FROM (SELECT DISTINCT item_id, model_id, true AS sold FROM order_item_fact)
FULL JOIN (SELECT DISTINCT item_id, model_id, true AS listed FROM model_dim)
    USING (item_id, model_id)
QUALIFY sharing_variants > 1
