WITH
-- include checkouts
SELECT
    order_id,
    user_id,
    address_id,
    TIMESTAMPTZ '2025-08-31 12:00:00+00' AS order_date,
    total_amount,
    0::DECIMAL(10, 2) AS shipping_amount,
    'Pending' AS status
FROM new_orders
