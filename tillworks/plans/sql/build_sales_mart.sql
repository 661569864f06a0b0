WITH weighed AS (
    SELECT
        *,
        CASE
            WHEN max(total_price) OVER (PARTITION BY order_id) > 0
            THEN (greatest(total_price, 0) * 100)::HUGEINT
            ELSE 1
        END AS weight,
        (coalesce(shipping_amount, 0) * 100)::HUGEINT AS cents
    FROM order_items JOIN shop_orders USING (order_id)
),
running AS (
    SELECT
        *,
        sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id) AS so_far,
        sum(weight) OVER (PARTITION BY order_id) AS whole
    FROM weighed
),
rounded AS (
    SELECT *, sign(cents) * ((2 * abs(cents) * so_far + whole) // (2 * whole)) AS shared FROM running
)
SELECT
    order_item_id,
    order_id,
    (order_date AT TIME ZONE 'UTC')::DATE AS order_day,
    u.user_id,
    a.address_id,
    p.product_id,
    c.category_id,
    coalesce(lower(status) IN ('processing', 'shipped', 'delivered'), false) AS counted,
    qty,
    total_price,
    (
        (shared - lag(shared, 1, 0) OVER (PARTITION BY order_id ORDER BY order_item_id))::BIGINT * 0.01
    )::DECIMAL(10, 2) AS shipping_share
FROM rounded AS r
LEFT JOIN shop_users AS u ON u.user_id = r.user_id
LEFT JOIN addresses AS a ON a.address_id = r.address_id
LEFT JOIN products AS p ON p.product_id = r.product_id
LEFT JOIN categories AS c ON c.category_id = p.category_id
