WITH
-- include nested_entities,
-- include broken_json
SELECT DISTINCT
    'payments' AS table_name,
    'json' AS rule,
    'gateway_response' AS column_name,
    payment_id AS row_key,
    order_id
FROM payments JOIN broken_json USING (gateway_response)
