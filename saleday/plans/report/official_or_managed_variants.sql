-- uses: current_models, managed_shop_categories
SELECT v.item_id, v.model_id, v.shop_id, v.main_category,
       (m.shop_id IS NOT NULL)::INT AS is_managed,
       coalesce(s.is_official_shop = 1 AND s.status = 1, false)::INT AS is_official,
       greatest(is_managed, is_official) AS is_official_or_managed
FROM current_models v
LEFT JOIN managed_shop_categories m ON m.shop_id = v.shop_id AND m.main_category = v.main_category
LEFT JOIN shop_dim s ON s.shop_id = v.shop_id AND s.grass_date = DATE '2024-10-31'
