WITH
-- include sales
SELECT
    product_id,
    product_name,
    sum(qty)::BIGINT AS total_qty_sold,
    sum(total_price)::DECIMAL(22, 2) AS revenue
FROM sold JOIN products USING (product_id)
WHERE order_date >= TIMESTAMPTZ '2025-08-01 12:00:00+00'
GROUP BY ALL
ORDER BY total_qty_sold DESC, product_id
