WITH lines AS (FROM order_items JOIN products USING (product_id))
SELECT category_id, category_name, coalesce(sum(total_price), 0)::DECIMAL(22, 2) AS revenue
FROM categories LEFT JOIN lines USING (category_id)
GROUP BY ALL
ORDER BY revenue DESC, category_id
