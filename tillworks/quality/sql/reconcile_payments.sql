WITH
-- include nested_entities,
successes AS (
    SELECT order_id, sum(amount) AS total, count(*) AS attempts
    FROM payments
    WHERE lower(payment_status) = 'success'
    GROUP BY ALL
),
balances AS (
    SELECT
        order_id,
        if(lower(status) = 'delivered', total_amount + coalesce(shipping_amount, 0), 0)
            ::DECIMAL(22, 2) AS due,
        coalesce(total, 0)::DECIMAL(22, 2) AS paid,
        coalesce(attempts, 0) AS successful_payments
    FROM shop_orders LEFT JOIN successes USING (order_id)
    WHERE lower(status) IN ('delivered', 'cancelled', 'refunded')
)
SELECT
    *,
    CASE WHEN paid > due THEN 'overpaid' WHEN successful_payments = 0 THEN 'unpaid' ELSE 'underpaid' END
        AS finding
FROM balances
WHERE paid != due
