SELECT
    order_id,
    total_amount,
    count(order_item_id) AS line_count,
    coalesce(sum(total_price), 0)::DECIMAL(22, 2) AS lines_total,
    (total_amount - coalesce(sum(total_price), 0))::DECIMAL(22, 2) AS difference,
    count(*) FILTER (total_price != qty * unit_price) AS mispriced_lines
FROM shop_orders LEFT JOIN order_items USING (order_id)
GROUP BY order_id, total_amount
HAVING line_count = 0 OR difference != 0 OR mispriced_lines > 0
