carts AS (
    SELECT cart_id, user_id FROM shop_users WHERE cart_id IS NOT NULL
),
product_images AS (
    SELECT product_id, unnest(item)
    FROM (SELECT product_id, unnest(images) AS item FROM products)
    WHERE item IS NOT NULL
),
payments AS (
    SELECT order_id, unnest(item)
    FROM (SELECT order_id, unnest(shop_orders.payments) AS item FROM shop_orders)
    WHERE item IS NOT NULL
),
shipments AS (
    SELECT order_id, unnest(item)
    FROM (SELECT order_id, unnest(shop_orders.shipments) AS item FROM shop_orders)
    WHERE item IS NOT NULL
)
