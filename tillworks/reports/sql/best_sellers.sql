WITH
-- include sales
SELECT product_id, product_name, sum(qty)::BIGINT AS qty_sold
FROM sold JOIN products USING (product_id)
GROUP BY ALL
ORDER BY qty_sold DESC, product_id
LIMIT 10
