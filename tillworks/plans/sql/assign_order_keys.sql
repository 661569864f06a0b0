WITH renumbered AS (
    SELECT order_id, row_number() OVER (ORDER BY order_date NULLS FIRST, order_id) AS new_order_id
    FROM shop_orders
)
SELECT
    order_item_id,
    order_id,
    new_order_id,
    row_number() OVER (ORDER BY new_order_id, order_item_id) AS new_order_item_id
FROM order_items JOIN renumbered USING (order_id)
