WITH
-- include sales,
monthly AS (
    SELECT
        strftime(order_date AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
        category_id, product_id, product_name,
        sum(qty)::BIGINT AS units,
        sum(total_price)::DECIMAL(22, 2) AS revenue
    FROM sold JOIN products USING (product_id) JOIN categories USING (category_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    year_month,
    category_id,
    (row_number() OVER (PARTITION BY year_month, category_id ORDER BY revenue DESC, product_id))
        ::INTEGER AS place,
    product_id, product_name, units, revenue
FROM monthly
QUALIFY place <= 5
