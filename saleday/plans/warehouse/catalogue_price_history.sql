WITH marked AS (
    SELECT *, lag((grass_date + 1, model_price, model_rebate_amt, model_status))
                  OVER (PARTITION BY item_id, model_id ORDER BY grass_date)
              IS DISTINCT FROM (grass_date, model_price, model_rebate_amt, model_status) AS begins
    FROM model_dim
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY item_id, model_id ORDER BY grass_date) AS period
    FROM marked
)
SELECT item_id, model_id, min(grass_date) AS valid_from, max(grass_date) AS valid_to,
       model_price, model_rebate_amt, model_status,
       valid_to = (SELECT max(grass_date) FROM model_dim) AS is_current
FROM numbered
GROUP BY item_id, model_id, period, model_price, model_rebate_amt, model_status
