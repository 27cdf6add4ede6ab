-- uses: run_lines
WITH classed AS (
    SELECT run, item_id, model_id, order_fraction AS orders, gmv_usd AS usd, item_amount AS qty,
           is_flash = 1 AS flash,
           is_special = 1 AS special,
           is_dday = 1 AND NOT special AS dday,
           is_midmonth = 1 AND NOT special AS midmonth,
           is_dday = 0 AND NOT special AS ordinary
    FROM run_lines
)
SELECT run, item_id, model_id,
       sum(orders) FILTER (dday AND flash) AS dday_flash_orders,
       sum(orders) FILTER (dday AND NOT flash) AS dday_nonflash_orders,
       (sum(usd) FILTER (dday AND flash))::DECIMAL(28, 4) AS dday_flash_usd,
       (sum(usd) FILTER (dday AND NOT flash))::DECIMAL(28, 4) AS dday_nonflash_usd,
       (sum(qty) FILTER (dday))::BIGINT AS dday_qty,
       sum(orders) FILTER (midmonth AND flash) AS midmonth_flash_orders,
       sum(orders) FILTER (midmonth AND NOT flash) AS midmonth_nonflash_orders,
       (sum(usd) FILTER (midmonth AND flash))::DECIMAL(28, 4) AS midmonth_flash_usd,
       (sum(usd) FILTER (midmonth AND NOT flash))::DECIMAL(28, 4) AS midmonth_nonflash_usd,
       (sum(qty) FILTER (midmonth))::BIGINT AS midmonth_qty,
       sum(orders) FILTER (special) AS special_orders,
       (sum(usd) FILTER (special))::DECIMAL(28, 4) AS special_usd,
       (sum(qty) FILTER (special))::BIGINT AS special_qty,
       sum(orders) FILTER (ordinary AND flash) AS ordinary_flash_orders,
       sum(orders) FILTER (ordinary AND NOT flash) AS ordinary_nonflash_orders,
       (sum(usd) FILTER (ordinary AND flash))::DECIMAL(28, 4) AS ordinary_flash_usd,
       (sum(usd) FILTER (ordinary AND NOT flash))::DECIMAL(28, 4) AS ordinary_nonflash_usd,
       (sum(qty) FILTER (ordinary AND NOT flash))::BIGINT AS ordinary_nonflash_qty
FROM classed
GROUP BY ALL
