-- uses: categorised_models
SELECT * FROM categorised_models WHERE grass_date = DATE '2024-10-30'
