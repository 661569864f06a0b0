SELECT product_id, product_name, count(DISTINCT view_id) AS views
FROM products JOIN product_views USING (product_id)
WHERE viewed_at >= TIMESTAMPTZ '2025-08-01 12:00:00+00'
GROUP BY ALL
ORDER BY views DESC, product_id
LIMIT 20
