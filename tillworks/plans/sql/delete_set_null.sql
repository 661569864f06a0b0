WITH deletes AS (FROM write_requests WHERE verb = 'delete'),
gone_categories AS (
    SELECT category_id FROM categories JOIN deletes USING (category_id) WHERE entity = 'categories'
),
gone_addresses AS (
    SELECT address_id FROM addresses JOIN deletes USING (address_id) WHERE entity = 'addresses'
)
SELECT 'categories' AS table_name, category_id AS row_key, 'deleted' AS effect FROM gone_categories
UNION SELECT 'addresses', address_id, 'deleted' FROM gone_addresses
UNION
SELECT 'products', product_id, 'category_id_nulled'
FROM products JOIN gone_categories USING (category_id)
UNION
SELECT 'shop_orders', order_id, 'address_id_nulled'
FROM shop_orders JOIN gone_addresses USING (address_id)
