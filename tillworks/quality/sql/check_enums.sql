WITH
-- include nested_entities,
stored (table_name, column_name, row_key, value, choices) AS (
    SELECT 'addresses', 'address_type', address_id, address_type, ['home', 'office'] FROM addresses
    UNION ALL
    SELECT 'shop_orders', 'status', order_id, status,
        ['pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded']
    FROM shop_orders
    UNION ALL
    SELECT 'payments', 'payment_method', payment_id, payment_method,
        ['upi', 'card', 'netbanking', 'cod']
    FROM payments
    UNION ALL
    SELECT 'payments', 'payment_status', payment_id, payment_status,
        ['initiated', 'success', 'failed', 'refunded']
    FROM payments
)
SELECT DISTINCT table_name, 'enum' AS rule, column_name, row_key, value AS bad_value
FROM stored
WHERE NOT list_contains(choices, lower(value))
