SELECT
    order_id, order_date, status, total_amount,
    order_item_id, product_id, product_name, qty, unit_price, total_price
FROM shop_orders JOIN order_items USING (order_id) JOIN products USING (product_id)
WHERE user_id = 1
ORDER BY order_date DESC NULLS LAST, order_item_id
