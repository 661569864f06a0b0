WITH
-- include sales
SELECT
    (order_date AT TIME ZONE 'UTC')::DATE AS order_day,
    category_id,
    sum(qty)::BIGINT AS units,
    sum(total_price)::DECIMAL(22, 2) AS revenue,
    count(DISTINCT order_id) AS orders_count
FROM sold JOIN products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
