WITH
-- include nested_entities,
parts (table_name, row_key, order_id) AS (
    SELECT 'shop_orders', order_id, order_id FROM shop_orders
    UNION SELECT 'order_items', order_item_id, order_id FROM order_items
    UNION SELECT 'payments', payment_id, order_id FROM payments
    UNION SELECT 'shipments', shipment_id, order_id FROM shipments
)
FROM parts SEMI JOIN shop_orders USING (order_id)
WHERE row_key IS NOT NULL
    AND order_id IN (SELECT order_id FROM write_requests WHERE verb = 'delete' AND entity = 'shop_orders')
