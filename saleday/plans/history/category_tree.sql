-- uses: current_models
WITH paths AS (
    SELECT 'kpi' AS tree, item_id, model_id, model_stock, unnest(kpi_categories) AS entries
    FROM current_models
    UNION ALL
    SELECT 'display', item_id, model_id, model_stock, unnest(fe_display_categories)
    FROM current_models
), nodes AS (
    SELECT DISTINCT tree, item_id, model_id, model_stock, entries[1:steps] AS node_path
    FROM (SELECT *, unnest(generate_series(1, len(entries))) AS steps FROM paths)
    WHERE list_count(node_path) = steps
)
SELECT tree, node_path, len(node_path)::INT AS depth,
       string_split(node_path[-1], ':')[2] AS category_name,
       count(*) AS variants,
       count(DISTINCT item_id) AS item_count,
       coalesce(sum(model_stock), 0)::BIGINT AS stock
FROM nodes
GROUP BY tree, node_path
