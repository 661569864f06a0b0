WITH
-- include nested_entities,
-- include primary_keys,
-- include entity_names
SELECT
    table_name,
    if(
        table_name IN ('product_views', 'product_search_logs'),
        count(DISTINCT row_key),
        count(column_name)
    ) AS row_count,
    min(row_key) AS min_key,
    max(row_key) AS max_key
FROM entity_names LEFT JOIN primary_keys USING (table_name)
GROUP BY table_name
