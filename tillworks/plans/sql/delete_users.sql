WITH gone AS (
    SELECT user_id, cart_id
    FROM shop_users
    WHERE user_id IN (SELECT user_id FROM write_requests WHERE verb = 'delete' AND entity = 'shop_users')
),
gone_addresses AS (SELECT address_id FROM addresses JOIN gone USING (user_id))
SELECT 'shop_users' AS table_name, user_id AS row_key, 'deleted' AS effect FROM gone
UNION SELECT 'addresses', address_id, 'deleted' FROM gone_addresses
UNION SELECT 'reviews', review_id, 'deleted' FROM reviews JOIN gone USING (user_id)
UNION SELECT 'carts', cart_id, 'deleted' FROM gone WHERE cart_id IS NOT NULL
UNION SELECT 'cart_items', cart_item_id, 'deleted' FROM cart_items JOIN gone USING (cart_id)
UNION SELECT 'shop_orders', order_id, 'user_id_nulled' FROM shop_orders JOIN gone USING (user_id)
UNION SELECT 'product_views', view_id, 'user_id_nulled' FROM product_views JOIN gone USING (user_id)
UNION
SELECT 'product_search_logs', search_id, 'user_id_nulled'
FROM product_search_logs JOIN gone USING (user_id)
UNION
SELECT 'shop_orders', order_id, 'address_id_nulled'
FROM shop_orders JOIN gone_addresses USING (address_id)
