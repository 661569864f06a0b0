counted AS (
    FROM shop_orders WHERE lower(status) IN ('processing', 'shipped', 'delivered')
),
sold AS (
    SELECT order_items.*, user_id, order_date FROM order_items JOIN counted USING (order_id)
)
