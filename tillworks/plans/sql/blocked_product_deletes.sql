WITH
-- include product_deletes
FROM product_deletes
WHERE cart_lines + order_lines > 0
