product_deletes AS (
    SELECT
        product_id,
        (SELECT count(*) FROM cart_items WHERE product_id = products.product_id) AS cart_lines,
        (SELECT count(*) FROM order_items WHERE product_id = products.product_id) AS order_lines
    FROM products
    WHERE product_id IN (SELECT product_id FROM write_requests WHERE verb = 'delete' AND entity = 'products')
)
