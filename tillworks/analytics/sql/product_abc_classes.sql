WITH
-- include sales,
earners AS (
    SELECT product_id, sum(total_price)::DECIMAL(22, 2) AS revenue
    FROM sold JOIN products USING (product_id)
    GROUP BY ALL
    HAVING revenue > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS place,
        (sum(revenue) OVER best_first)::DECIMAL(22, 2) AS cumulative_revenue
    FROM earners
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT *, CASE
    WHEN (cumulative_revenue - revenue) * 100 < 80 * sum(revenue) OVER () THEN 'A'
    WHEN (cumulative_revenue - revenue) * 100 < 95 * sum(revenue) OVER () THEN 'B'
    ELSE 'C' END AS abc_class
FROM ranked
