WITH
-- include queue,
-- include restated_orders,
lines AS (
    SELECT
        category_id,
        order_id,
        total_price,
        lower(old_status) IN ('processing', 'shipped', 'delivered') AS did_count,
        lower(status) IN ('processing', 'shipped', 'delivered') AS does_count
    FROM order_items JOIN restated_orders USING (order_id) JOIN products USING (product_id)
)
SELECT
    category_id,
    coalesce(sum(total_price) FILTER (did_count), 0)::DECIMAL(22, 2) AS revenue_before,
    count(DISTINCT order_id) FILTER (did_count) AS orders_before,
    coalesce(sum(total_price) FILTER (does_count), 0)::DECIMAL(22, 2) AS revenue_after,
    count(DISTINCT order_id) FILTER (does_count) AS orders_after
FROM categories LEFT JOIN lines USING (category_id)
GROUP BY category_id
