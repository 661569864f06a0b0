WITH
-- include nested_entities,
-- include primary_keys
SELECT table_name, 'primary_key' AS rule, column_name, row_key, count(*) AS occurrences
FROM primary_keys
GROUP BY ALL
HAVING count(*) > 1 OR row_key IS NULL
