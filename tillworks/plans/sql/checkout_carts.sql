WITH
-- include checkouts,
headers AS (
    SELECT
        request_id, order_id, user_id, address_id, total_amount,
        0::DECIMAL(10, 2) AS shipping_amount,
        'Pending' AS status,
        TIMESTAMPTZ '2025-08-31 12:00:00+00' AS order_date
    FROM new_orders
)
SELECT
    request_id,
    CASE
        WHEN order_id IS NOT NULL THEN 'ordered'
        WHEN NOT EXISTS (FROM filled WHERE cart_id = calls.cart_id) THEN 'empty'
        WHEN EXISTS (FROM new_orders WHERE cart_id = calls.cart_id AND request_id < calls.request_id)
            THEN 'empty'
        ELSE 'refused'
    END AS outcome,
    headers.* EXCLUDE (request_id)
FROM calls LEFT JOIN headers USING (request_id)
