WITH
-- include nested_entities,
tracked AS (
    SELECT
        order_id,
        lower(shop_orders.status) AS state,
        count(shipments.order_id) AS parcels,
        count(shipped_at) AS shipped,
        count(delivered_at) AS delivered,
        bool_or(delivered_at < shipped_at) AS backwards
    FROM shop_orders LEFT JOIN shipments USING (order_id)
    GROUP BY ALL
)
SELECT order_id, parcels, shipped, delivered, CASE
    WHEN backwards THEN 'delivered_before_shipped'
    WHEN state IN ('pending', 'cancelled') AND shipped > 0 THEN 'shipped_unexpectedly'
    WHEN state IN ('shipped', 'delivered') AND shipped = 0 THEN 'never_shipped'
    WHEN state = 'delivered' AND delivered < parcels THEN 'delivery_unconfirmed'
    END AS finding
FROM tracked
WHERE finding IS NOT NULL
