WITH
-- include nested_entities,
-- include text_sizes,
-- include broken_json,
-- include entity_names,
too_long AS (FROM text_sizes WHERE size > most),
judged_users AS (
    SELECT user_id, CASE
        WHEN full_name IS NULL OR email IS NULL OR password_hash IS NULL
            OR user_id IN (SELECT row_key FROM too_long WHERE table_name = 'shop_users') THEN 'invalid'
        WHEN user_id > min(user_id) OVER (PARTITION BY lower(strip_accents(email)))
            OR phone IS NOT NULL
            AND user_id > min(user_id) OVER (PARTITION BY lower(strip_accents(phone))) THEN 'duplicate'
        ELSE 'accepted' END AS verdict
    FROM shop_users
),
good_users AS (SELECT user_id FROM judged_users WHERE verdict = 'accepted'),
judged_categories AS (
    SELECT category_id, CASE
        WHEN category_id IN (SELECT row_key FROM too_long WHERE table_name = 'categories') THEN 'invalid'
        WHEN category_id > min(category_id) OVER (PARTITION BY lower(strip_accents(category_name)))
            THEN 'duplicate'
        ELSE 'accepted' END AS verdict
    FROM categories
),
judged_addresses AS (
    SELECT address_id, CASE
        WHEN lower(address_type) NOT IN ('home', 'office')
            OR address_id IN (SELECT row_key FROM too_long WHERE table_name = 'addresses') THEN 'invalid'
        WHEN user_id NOT IN (FROM good_users) THEN 'orphaned'
        ELSE 'accepted' END AS verdict
    FROM addresses
),
judged_products AS (
    SELECT product_id, CASE
        WHEN product_id IN (SELECT row_key FROM too_long WHERE table_name = 'products') THEN 'invalid'
        WHEN category_id IS NOT NULL
            AND category_id NOT IN (SELECT category_id FROM judged_categories WHERE verdict = 'accepted')
            THEN 'orphaned'
        ELSE 'accepted' END AS verdict
    FROM products
),
good_products AS (SELECT product_id FROM judged_products WHERE verdict = 'accepted'),
judged_carts AS (
    SELECT cart_id, CASE
        WHEN count(*) OVER (PARTITION BY cart_id) > 1 THEN 'duplicate'
        WHEN user_id NOT IN (FROM good_users) THEN 'orphaned'
        ELSE 'accepted' END AS verdict
    FROM carts
),
judged_orders AS (
    SELECT order_id, CASE
        WHEN lower(status) NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
            THEN 'invalid'
        WHEN user_id IS NOT NULL AND user_id NOT IN (FROM good_users)
            OR address_id IS NOT NULL
            AND address_id NOT IN (SELECT address_id FROM judged_addresses WHERE verdict = 'accepted')
            THEN 'orphaned'
        ELSE 'accepted' END AS verdict
    FROM shop_orders
),
good_orders AS (SELECT order_id FROM judged_orders WHERE verdict = 'accepted'),
verdicts (table_name, verdict) AS (
    SELECT 'shop_users', verdict FROM judged_users
    UNION ALL SELECT 'categories', verdict FROM judged_categories
    UNION ALL SELECT 'addresses', verdict FROM judged_addresses
    UNION ALL SELECT 'products', verdict FROM judged_products
    UNION ALL SELECT 'carts', verdict FROM judged_carts
    UNION ALL SELECT 'shop_orders', verdict FROM judged_orders
    UNION ALL
    SELECT 'product_images', CASE
        WHEN image_id IS NULL OR image_url IS NULL OR length(image_url) > 1024 THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY image_id) > 1 THEN 'duplicate'
        WHEN product_id NOT IN (FROM good_products) THEN 'orphaned'
        ELSE 'accepted' END
    FROM product_images
    UNION ALL
    SELECT 'inventory', if(product_id IN (FROM good_products), 'accepted', 'orphaned') FROM inventory
    UNION ALL
    SELECT 'cart_items', CASE
        WHEN cart_item_id > min(cart_item_id) OVER (PARTITION BY cart_id, product_id) THEN 'duplicate'
        WHEN product_id NOT IN (FROM good_products)
            OR cart_id NOT IN (SELECT cart_id FROM judged_carts WHERE verdict = 'accepted') THEN 'orphaned'
        ELSE 'accepted' END
    FROM cart_items
    UNION ALL
    SELECT 'order_items',
        if(order_id IN (FROM good_orders) AND product_id IN (FROM good_products), 'accepted', 'orphaned')
    FROM order_items
    UNION ALL
    SELECT 'payments', CASE
        WHEN payment_id IS NULL OR payment_method IS NULL OR amount IS NULL
            OR lower(payment_method) NOT IN ('upi', 'card', 'netbanking', 'cod')
            OR lower(payment_status) NOT IN ('initiated', 'success', 'failed', 'refunded')
            OR gateway_response IN (FROM broken_json) THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY payment_id) > 1 THEN 'duplicate'
        WHEN order_id NOT IN (FROM good_orders) THEN 'orphaned'
        ELSE 'accepted' END
    FROM payments
    UNION ALL
    SELECT 'shipments', CASE
        WHEN shipment_id IS NULL
            OR length(carrier) > 100 OR length(tracking_number) > 200 OR length(status) > 50 THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY shipment_id) > 1 THEN 'duplicate'
        WHEN order_id NOT IN (FROM good_orders) THEN 'orphaned'
        ELSE 'accepted' END
    FROM shipments
    UNION ALL
    SELECT 'reviews', CASE
        WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5
            OR length(title) > 255 OR strlen(body) > 65535 THEN 'invalid'
        WHEN product_id NOT IN (FROM good_products) OR user_id NOT IN (FROM good_users) THEN 'orphaned'
        ELSE 'accepted' END
    FROM reviews
    UNION ALL
    SELECT 'product_views', CASE
        WHEN length(session_id) > 255 THEN 'invalid'
        WHEN product_id NOT IN (FROM good_products)
            OR user_id IS NOT NULL AND user_id NOT IN (FROM good_users) THEN 'orphaned'
        ELSE 'accepted' END
    FROM (SELECT DISTINCT * FROM product_views)
    UNION ALL
    SELECT 'product_search_logs', CASE
        WHEN length(query_text) > 500 THEN 'invalid'
        WHEN user_id IS NOT NULL AND user_id NOT IN (FROM good_users) THEN 'orphaned'
        ELSE 'accepted' END
    FROM (SELECT DISTINCT * FROM product_search_logs)
)
SELECT
    table_name,
    count(verdict) AS rows_read,
    count(*) FILTER (verdict = 'invalid') AS invalid,
    count(*) FILTER (verdict = 'duplicate') AS duplicate,
    count(*) FILTER (verdict = 'orphaned') AS orphaned,
    count(*) FILTER (verdict = 'accepted') AS accepted
FROM entity_names LEFT JOIN verdicts USING (table_name)
GROUP BY table_name
