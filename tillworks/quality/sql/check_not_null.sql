WITH
-- include nested_entities,
missing (table_name, column_name, row_key) AS (
    SELECT 'shop_users', 'full_name', user_id FROM shop_users WHERE full_name IS NULL
    UNION SELECT 'shop_users', 'email', user_id FROM shop_users WHERE email IS NULL
    UNION SELECT 'shop_users', 'password_hash', user_id FROM shop_users WHERE password_hash IS NULL
    UNION SELECT 'reviews', 'rating', review_id FROM reviews WHERE rating IS NULL
    UNION SELECT 'product_images', 'image_id', image_id FROM product_images WHERE image_id IS NULL
    UNION SELECT 'product_images', 'image_url', image_id FROM product_images WHERE image_url IS NULL
    UNION SELECT 'payments', 'payment_id', payment_id FROM payments WHERE payment_id IS NULL
    UNION SELECT 'payments', 'payment_method', payment_id FROM payments WHERE payment_method IS NULL
    UNION SELECT 'payments', 'amount', payment_id FROM payments WHERE amount IS NULL
    UNION SELECT 'shipments', 'shipment_id', shipment_id FROM shipments WHERE shipment_id IS NULL
)
SELECT table_name, 'not_null' AS rule, column_name, row_key FROM missing
