WITH
-- include nested_entities,
methods AS (SELECT unnest(['UPI', 'Card', 'NetBanking', 'COD']) AS declared)
SELECT
    strftime(order_date AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
    coalesce(declared, 'other') AS payment_method,
    count(*) AS attempts,
    count(*) FILTER (lower(payment_status) = 'success') AS succeeded,
    count(*) FILTER (lower(payment_status) = 'failed') AS failed,
    count(*) FILTER (lower(payment_status) = 'refunded') AS refunded,
    coalesce(sum(amount) FILTER (lower(payment_status) = 'success'), 0)::DECIMAL(22, 2) AS collected
FROM payments AS attempt
JOIN shop_orders USING (order_id)
LEFT JOIN methods ON lower(declared) = lower(attempt.payment_method)
GROUP BY ALL
