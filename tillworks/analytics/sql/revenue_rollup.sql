WITH
-- include sales,
lines AS (
    SELECT
        strftime(order_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
        category_id AS category,
        lower(brand) AS maker,
        order_id, qty, total_price,
        unnest(['brand', 'category', 'month', 'total']) AS level
    FROM sold JOIN products USING (product_id)
    WHERE order_date IS NOT NULL
)
SELECT
    level,
    if(level = 'total', NULL, month) AS year_month,
    if(level IN ('brand', 'category'), category, NULL) AS category_id,
    if(level = 'brand', maker, NULL) AS brand,
    sum(qty)::BIGINT AS units,
    sum(total_price)::DECIMAL(22, 2) AS revenue,
    count(DISTINCT order_id) AS orders_count
FROM lines
GROUP BY ALL
