-- uses: reported_tiers=first_tiers, run_lines, run_prices, run_report
WITH candidates AS (
    SELECT main_category, min(shop_id) AS shop_id, item_id, model_id, total_gmv_usd, dday_qty,
           model_stock, current_offer_price
    FROM run_report SEMI JOIN run_prices USING (item_id, model_id)
    WHERE model_status = 1 AND item_status = 'normal' AND model_stock > 0 AND is_penalised = 0
    GROUP BY ALL
), medians AS (
    SELECT item_id, model_id, quantile_disc(item_price_pp, 0.5) AS median_price
    FROM order_item_fact
    GROUP BY ALL
    HAVING count(item_price_pp) >= 5 AND median_price > 0
), yardsticks AS (
    SELECT item_id, model_id, coalesce(median_price, current_offer_price)::DECIMAL(28, 4) AS usual
    FROM candidates LEFT JOIN medians USING (item_id, model_id)
), believable AS (
    SELECT item_id, model_id, min(net_price) AS lowest_price
    FROM run_lines JOIN yardsticks USING (item_id, model_id)
    WHERE retail AND is_special = 0 AND item_price_pp > 0 AND net_price > 0
      AND (item_price_pp BETWEEN 0.1 * usual AND 10 * usual) IS NOT false
    GROUP BY ALL
)
SELECT candidates.*, least(lowest_price, current_offer_price) AS price_to_ask,
       (rank() OVER best_first)::INT AS place
FROM candidates LEFT JOIN believable USING (item_id, model_id)
WINDOW best_first AS (PARTITION BY main_category ORDER BY total_gmv_usd DESC, item_id, model_id)
QUALIFY place <= 50
