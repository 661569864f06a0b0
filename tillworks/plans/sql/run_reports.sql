WITH
-- include sales
SELECT 'best_sellers' AS report, least(count(DISTINCT product_id), 10) AS row_count
FROM sold JOIN products USING (product_id)
UNION ALL
SELECT 'category_revenue', count(*) FROM categories
UNION ALL
SELECT 'order_history', count(*)
FROM shop_orders JOIN order_items USING (order_id) JOIN products USING (product_id)
WHERE user_id = 1
UNION ALL
SELECT 'most_viewed', least(count(DISTINCT product_id), 20)
FROM product_views JOIN products USING (product_id)
WHERE viewed_at >= TIMESTAMPTZ '2025-08-01 12:00:00+00'
UNION ALL
SELECT 'top_searches', least(count(*), 20)
FROM (SELECT DISTINCT lower(strip_accents(query_text)) FROM product_search_logs)
UNION ALL
SELECT 'views_vs_sales', least(count(*), 50) FROM products
UNION ALL
SELECT 'product_ratings', count(*) FROM products
UNION ALL
SELECT 'monthly_revenue', count(DISTINCT strftime(order_date AT TIME ZONE 'UTC', '%Y-%m'))
FROM counted
WHERE order_date >= TIMESTAMPTZ '2025-02-28 00:00:00+00'
