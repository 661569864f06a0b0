SELECT min(categories.category_name) AS category_name, sum(qty * unit_price)::DECIMAL(22, 2) AS revenue
FROM categories JOIN products USING (category_id) JOIN order_items USING (product_id)
GROUP BY lower(strip_accents(categories.category_name))
ORDER BY 2 DESC, 1
