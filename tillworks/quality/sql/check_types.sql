WITH
-- include nested_entities,
-- include text_sizes
SELECT DISTINCT table_name, 'length' AS rule, column_name, row_key, size::INTEGER AS actual_size
FROM text_sizes
WHERE size > most
