SELECT product_id, product_name, stock, reserved
FROM inventory JOIN products USING (product_id)
WHERE stock < 10
ORDER BY stock, product_id
