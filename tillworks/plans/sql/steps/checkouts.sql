calls AS (
    SELECT DISTINCT request_id, cart_id, user_id, address_id
    FROM write_requests
    WHERE verb = 'checkout'
),
priced AS (
    SELECT *, quantity * unit_price::DECIMAL(24, 2) AS amount FROM cart_items
),
filled AS (
    SELECT
        cart_id,
        count(*) AS line_count,
        sum(amount) AS total,
        bool_and(abs(amount) < 10000000000 AND product_id IN (SELECT product_id FROM products))
            AS sound
    FROM priced
    GROUP BY cart_id
),
successes AS (
    FROM calls JOIN filled USING (cart_id)
    WHERE sound
        AND abs(total) < 10000000000
        AND user_id IN (SELECT user_id FROM shop_users)
        AND (address_id IS NULL OR address_id IN (SELECT address_id FROM addresses))
    QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY request_id) = 1
),
new_orders AS (
    SELECT
        *,
        total::DECIMAL(12, 2) AS total_amount,
        (SELECT coalesce(max(order_id), 0) FROM shop_orders) + row_number() OVER (ORDER BY request_id)
            AS order_id
    FROM successes
),
new_lines AS (
    SELECT
        (SELECT coalesce(max(order_item_id), 0) FROM order_items)
            + row_number() OVER (ORDER BY request_id, cart_item_id) AS order_item_id,
        order_id,
        product_id,
        quantity AS qty,
        unit_price::DECIMAL(12, 2) AS unit_price,
        amount::DECIMAL(12, 2) AS total_price
    FROM new_orders JOIN priced USING (cart_id)
)
