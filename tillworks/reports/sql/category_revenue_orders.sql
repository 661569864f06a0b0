WITH
-- include sales
SELECT
    category_id,
    category_name,
    sum(total_price)::DECIMAL(22, 2) AS revenue,
    count(DISTINCT order_id) AS orders_count
FROM sold JOIN products USING (product_id) JOIN categories USING (category_id)
GROUP BY ALL
ORDER BY revenue DESC, category_id
