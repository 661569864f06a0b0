text_sizes (table_name, column_name, row_key, size, most) AS (
    SELECT 'shop_users', 'full_name', user_id, length(full_name), 100 FROM shop_users
    UNION ALL SELECT 'shop_users', 'email', user_id, length(email), 100 FROM shop_users
    UNION ALL SELECT 'shop_users', 'phone', user_id, length(phone), 15 FROM shop_users
    UNION ALL SELECT 'shop_users', 'password_hash', user_id, length(password_hash), 255 FROM shop_users
    UNION ALL SELECT 'addresses', 'house_no', address_id, length(house_no), 100 FROM addresses
    UNION ALL SELECT 'addresses', 'street', address_id, length(street), 255 FROM addresses
    UNION ALL SELECT 'addresses', 'city', address_id, length(city), 100 FROM addresses
    UNION ALL SELECT 'addresses', 'state', address_id, length(state), 100 FROM addresses
    UNION ALL SELECT 'addresses', 'pincode', address_id, length(pincode), 10 FROM addresses
    UNION ALL SELECT 'addresses', 'country', address_id, length(country), 50 FROM addresses
    UNION ALL SELECT 'categories', 'category_name', category_id, length(category_name), 100 FROM categories
    UNION ALL SELECT 'categories', 'description', category_id, length(description), 255 FROM categories
    UNION ALL SELECT 'products', 'product_name', product_id, length(product_name), 200 FROM products
    UNION ALL SELECT 'products', 'brand', product_id, length(brand), 100 FROM products
    UNION ALL SELECT 'products', 'description', product_id, strlen(description), 65535 FROM products
    UNION ALL SELECT 'product_images', 'image_url', image_id, length(image_url), 1024 FROM product_images
    UNION ALL SELECT 'shipments', 'carrier', shipment_id, length(carrier), 100 FROM shipments
    UNION ALL SELECT 'shipments', 'tracking_number', shipment_id, length(tracking_number), 200 FROM shipments
    UNION ALL SELECT 'shipments', 'status', shipment_id, length(status), 50 FROM shipments
    UNION ALL SELECT 'reviews', 'title', review_id, length(title), 255 FROM reviews
    UNION ALL SELECT 'reviews', 'body', review_id, strlen(body), 65535 FROM reviews
    UNION ALL SELECT 'product_views', 'session_id', view_id, length(session_id), 255 FROM product_views
    UNION ALL SELECT 'product_search_logs', 'query_text', search_id, length(query_text), 500 FROM product_search_logs
)
