-- uses: current_models, offer_price_stats
WITH history AS (
    SELECT item_id, model_id, min(lowest_price_incl_flash) AS low,
           min(lowest_price_excl_flash) AS regular_low
    FROM offer_price_stats
    GROUP BY ALL
)
SELECT item_id, model_id, shop_id, current_offer_price,
       low AS lowest_price_incl_flash,
       regular_low AS lowest_price_excl_flash,
       CASE WHEN current_offer_price IS NULL THEN 'no_price'
            WHEN low IS NULL THEN 'no_history'
            WHEN current_offer_price <= low THEN 'best_price'
            WHEN current_offer_price <= regular_low THEN 'best_regular_price'
            ELSE 'dearer' END AS verdict,
       if(current_offer_price < low, 0, current_offer_price - low)::DECIMAL(19, 4) AS cut_needed
FROM current_models
LEFT JOIN history USING (item_id, model_id)
WHERE model_status = 1
