-- uses: offer_price_stats, day_type_performance
SELECT * FROM offer_price_stats JOIN day_type_performance USING (item_id, model_id)
