WITH
-- include nested_entities,
sliced (table_name, label, row_key) AS (
    SELECT 'shop_orders', strftime(order_date AT TIME ZONE 'UTC', '%Y-%m'), order_id FROM shop_orders
    UNION ALL
    SELECT 'product_views', strftime(viewed_at AT TIME ZONE 'UTC', '%Y-%m-%d'), view_id
    FROM product_views
    UNION ALL
    SELECT 'product_search_logs', strftime(searched_at AT TIME ZONE 'UTC', '%Y-%m-%d'), search_id
    FROM product_search_logs
    UNION ALL SELECT 'order_items', 'all', order_item_id FROM order_items
    UNION ALL SELECT 'payments', 'all', payment_id FROM payments
    UNION ALL SELECT 'reviews', 'all', review_id FROM reviews
    UNION ALL SELECT 'products', 'all', product_id FROM products
    UNION ALL SELECT 'inventory', 'all', product_id FROM inventory
)
SELECT
    table_name,
    coalesce(label, 'unknown') AS slice_name,
    count(*) AS row_count,
    min(row_key) AS min_key,
    max(row_key) AS max_key
FROM sliced
GROUP BY ALL
