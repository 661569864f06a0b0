WITH
-- include sales,
recent_views AS (FROM product_views WHERE viewed_at >= TIMESTAMPTZ '2025-08-01 12:00:00+00'),
recent_lines AS (FROM sold WHERE order_date >= TIMESTAMPTZ '2025-08-01 12:00:00+00')
SELECT
    product_id,
    product_name,
    (SELECT count(DISTINCT view_id) FROM recent_views WHERE product_id = products.product_id)
        AS views_last_30d,
    (SELECT coalesce(sum(qty), 0)::BIGINT FROM recent_lines WHERE product_id = products.product_id)
        AS qty_sold_last_30d
FROM products
ORDER BY 4 DESC, 3 DESC, 1
LIMIT 50
