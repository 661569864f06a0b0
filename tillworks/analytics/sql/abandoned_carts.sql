WITH filled AS (
    SELECT
        user_id,
        cart_id,
        max(greatest(cart_updated_at, added_at)) AS last_activity,
        count(*) AS line_count,
        sum(quantity * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2) AS cart_value,
        sum(quantity * coalesce(price, unit_price)::DECIMAL(22, 2))::DECIMAL(22, 2) AS current_value
    FROM shop_users JOIN cart_items USING (cart_id) LEFT JOIN products USING (product_id)
    GROUP BY ALL
)
FROM filled
WHERE last_activity < TIMESTAMPTZ '2025-08-24 12:00:00+00'
    AND NOT EXISTS (FROM shop_orders WHERE user_id = filled.user_id AND order_date >= last_activity)
