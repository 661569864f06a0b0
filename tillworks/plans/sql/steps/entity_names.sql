entity_names AS (
    SELECT unnest([
        'shop_users', 'addresses', 'categories', 'products', 'product_images', 'inventory', 'carts',
        'cart_items', 'shop_orders', 'order_items', 'payments', 'shipments', 'reviews',
        'product_views', 'product_search_logs'
    ]) AS table_name
)
