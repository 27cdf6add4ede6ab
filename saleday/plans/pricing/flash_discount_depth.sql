-- uses: dated_orders
WITH regular AS (
    SELECT item_id, model_id, create_timestamp, min(item_price_pp) AS price
    FROM dated_orders
    WHERE item_price_pp > 0 AND NOT flash
    GROUP BY ALL
)
SELECT f.item_id, f.model_id,
       count(*) AS flash_lines,
       count(price) AS compared_lines,
       count(*) FILTER (item_price_pp >= price) AS not_cheaper_lines,
       avg(item_price_pp::DOUBLE / price) AS mean_price_ratio
FROM (FROM dated_orders WHERE item_price_pp > 0 AND flash) f
ASOF LEFT JOIN regular r
    ON r.item_id = f.item_id AND r.model_id = f.model_id AND f.create_timestamp > r.create_timestamp
GROUP BY ALL
