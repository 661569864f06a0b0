SELECT any_value(product_name) AS product_name, sum(qty)::BIGINT AS total_sold
FROM products JOIN order_items USING (product_id)
GROUP BY product_id
ORDER BY 2 DESC, 1
