WITH steps AS (
    SELECT grass_date AS later_day, lag(grass_date) OVER (ORDER BY grass_date) AS earlier_day
    FROM (SELECT DISTINCT grass_date FROM model_dim)
    QUALIFY earlier_day IS NOT NULL
)
SELECT later_day AS grass_date, item_id, model_id,
       CASE WHEN a.shop_id IS NULL THEN 'added' WHEN b.shop_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           CASE WHEN a.shop_id IS DISTINCT FROM b.shop_id THEN 'shop_id' END,
           CASE WHEN a.model_price IS DISTINCT FROM b.model_price THEN 'model_price' END,
           CASE WHEN a.model_rebate_amt IS DISTINCT FROM b.model_rebate_amt
                THEN 'model_rebate_amt' END,
           CASE WHEN a.item_status IS DISTINCT FROM b.item_status THEN 'item_status' END,
           CASE WHEN a.model_status IS DISTINCT FROM b.model_status THEN 'model_status' END,
           CASE WHEN a.item_name IS DISTINCT FROM b.item_name THEN 'item_name' END,
           CASE WHEN a.kpi_categories IS DISTINCT FROM b.kpi_categories THEN 'kpi_categories' END
       ) END AS changed_columns
FROM (FROM model_dim JOIN steps ON grass_date = earlier_day) a
FULL JOIN (FROM model_dim JOIN steps ON grass_date = later_day) b
    USING (later_day, item_id, model_id)
WHERE changed_columns IS DISTINCT FROM ''
