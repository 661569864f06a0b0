SELECT product_id, stock, reserved, last_updated, false AS is_new FROM inventory
UNION ALL
SELECT product_id, 0, 0, TIMESTAMPTZ '2025-08-31 12:00:00+00', true
FROM products ANTI JOIN inventory USING (product_id)
