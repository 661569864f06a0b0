WITH
-- include sales
SELECT
    strftime(order_date AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
    sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM counted
WHERE order_date >= TIMESTAMPTZ '2025-02-28 00:00:00+00'
GROUP BY ALL
ORDER BY ALL
