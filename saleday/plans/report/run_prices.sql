-- uses: run_lines
SELECT run, shop_id, seller_type, item_id, model_id,
       avg(DISTINCT net_price) FILTER (is_special = 0) AS avg_price_incl_flash,
       avg(DISTINCT net_price) FILTER (is_special + is_flash = 0) AS avg_price_excl_flash,
       min(net_price) FILTER (is_special = 0) AS lowest_price_incl_flash,
       min(net_price) FILTER (is_special + is_flash = 0) AS lowest_price_excl_flash
FROM run_lines
WHERE retail
GROUP BY ALL
