WITH held (table_name, column_name, row_key, value) AS (
    SELECT 'shop_users', 'email', user_id, email FROM shop_users
    UNION ALL SELECT 'shop_users', 'phone', user_id, phone FROM shop_users
    UNION ALL SELECT 'categories', 'category_name', category_id, category_name FROM categories
    UNION ALL
    SELECT 'cart_items', 'cart_id,product_id', cart_item_id, concat(cart_id, ' ', product_id)
    FROM cart_items
)
SELECT table_name, 'unique' AS rule, column_name, row_key, min(row_key) OVER alike AS first_key
FROM held
WHERE value IS NOT NULL
WINDOW alike AS (PARTITION BY table_name, column_name, lower(strip_accents(value)))
QUALIFY count(*) OVER alike > 1
