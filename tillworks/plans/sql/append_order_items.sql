WITH
-- include queue,
new_lines AS (
    SELECT request_id AS order_item_id, product_id, ints['qty'] AS qty
    FROM queue SEMI JOIN shop_orders USING (order_id) SEMI JOIN products USING (product_id)
    WHERE verb = 'insert' AND entity = 'order_items' AND ints['qty'] IS NOT NULL
        AND amounts['unit_price'] IS NOT NULL AND amounts['total_price'] IS NOT NULL
),
-- include depleted
SELECT product_id, count(*) AS lines_added, sum(qty)::BIGINT AS units_added, stock, reserved
FROM new_lines LEFT JOIN depleted USING (product_id)
GROUP BY ALL
