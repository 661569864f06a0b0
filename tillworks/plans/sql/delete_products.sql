WITH
-- include nested_entities,
-- include product_deletes,
parts (table_name, row_key, product_id) AS (
    SELECT 'products', product_id, product_id FROM products
    UNION SELECT 'product_images', image_id, product_id FROM product_images
    UNION SELECT 'inventory', product_id, product_id FROM inventory
    UNION SELECT 'reviews', review_id, product_id FROM reviews
    UNION SELECT 'product_views', view_id, product_id FROM product_views
)
SELECT DISTINCT table_name, row_key, if(cart_lines + order_lines = 0, 'deleted', 'refused') AS effect
FROM parts JOIN product_deletes USING (product_id)
WHERE row_key IS NOT NULL AND (cart_lines + order_lines = 0 OR table_name = 'products')
