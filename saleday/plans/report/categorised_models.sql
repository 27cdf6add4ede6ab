-- The catalogue rows of all days with their category names.
SELECT *,
       string_split(kpi_categories[1][1], ':')[2] AS main_category,
       string_split(kpi_categories[1][2], ':')[2] AS sub_category,
       [string_split(entry, ':')[2] FOR entry IN fe_display_categories[1]] AS display_levels,
       (model_price::DECIMAL(19, 4) + model_rebate_amt)::DECIMAL(19, 4) AS current_offer_price
FROM model_dim
