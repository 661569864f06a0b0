primary_keys (table_name, column_name, row_key) AS (
    SELECT 'shop_users', 'user_id', user_id FROM shop_users
    UNION ALL SELECT 'addresses', 'address_id', address_id FROM addresses
    UNION ALL SELECT 'categories', 'category_id', category_id FROM categories
    UNION ALL SELECT 'products', 'product_id', product_id FROM products
    UNION ALL SELECT 'product_images', 'image_id', image_id FROM product_images
    UNION ALL SELECT 'inventory', 'product_id', product_id FROM inventory
    UNION ALL SELECT 'carts', 'cart_id', cart_id FROM carts
    UNION ALL SELECT 'cart_items', 'cart_item_id', cart_item_id FROM cart_items
    UNION ALL SELECT 'shop_orders', 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_item_id', order_item_id FROM order_items
    UNION ALL SELECT 'payments', 'payment_id', payment_id FROM payments
    UNION ALL SELECT 'shipments', 'shipment_id', shipment_id FROM shipments
    UNION ALL SELECT 'reviews', 'review_id', review_id FROM reviews
    UNION ALL SELECT 'product_views', 'view_id', view_id FROM product_views
    UNION ALL SELECT 'product_search_logs', 'search_id', search_id FROM product_search_logs
)
