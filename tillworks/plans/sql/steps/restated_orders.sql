status_updates AS (
    SELECT order_id, request_id, declared AS new_status
    FROM queue
    LEFT JOIN (
        SELECT unnest(['Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled', 'Refunded'])
            AS declared
    ) ON lower(declared) = lower(doc ->> 'status')
    WHERE verb = 'update' AND entity = 'shop_orders' AND 'status' IN given
        AND (declared IS NOT NULL OR (doc ->> 'status') IS NULL)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY request_id DESC) = 1
),
restated_orders AS (
    SELECT
        order_id,
        shop_orders.status AS old_status,
        if(request_id IS NULL, shop_orders.status, new_status) AS status,
        request_id AS last_request_id
    FROM shop_orders LEFT JOIN status_updates USING (order_id)
)
