WITH pointers (table_name, column_name, row_key, target) AS (
    SELECT 'addresses', 'user_id', address_id, user_id FROM addresses
    UNION SELECT 'shop_orders', 'user_id', order_id, user_id FROM shop_orders
    UNION SELECT 'reviews', 'user_id', review_id, user_id FROM reviews
    UNION SELECT 'product_views', 'user_id', view_id, user_id FROM product_views
    UNION SELECT 'product_search_logs', 'user_id', search_id, user_id FROM product_search_logs
    UNION SELECT 'inventory', 'product_id', product_id, product_id FROM inventory
    UNION SELECT 'cart_items', 'product_id', cart_item_id, product_id FROM cart_items
    UNION SELECT 'order_items', 'product_id', order_item_id, product_id FROM order_items
    UNION SELECT 'reviews', 'product_id', review_id, product_id FROM reviews
    UNION SELECT 'product_views', 'product_id', view_id, product_id FROM product_views
    UNION SELECT 'products', 'category_id', product_id, category_id FROM products
    UNION SELECT 'shop_orders', 'address_id', order_id, address_id FROM shop_orders
    UNION SELECT 'order_items', 'order_id', order_item_id, order_id FROM order_items
    UNION SELECT 'cart_items', 'cart_id', cart_item_id, cart_id FROM cart_items
),
parents (column_name, target) AS (
    SELECT 'user_id', user_id FROM shop_users
    UNION SELECT 'product_id', product_id FROM products
    UNION SELECT 'category_id', category_id FROM categories
    UNION SELECT 'address_id', address_id FROM addresses
    UNION SELECT 'order_id', order_id FROM shop_orders
    UNION SELECT 'cart_id', cart_id FROM shop_users
)
SELECT table_name, 'foreign_key' AS rule, column_name, row_key, target AS missing_key
FROM pointers ANTI JOIN parents USING (column_name, target)
WHERE target IS NOT NULL
