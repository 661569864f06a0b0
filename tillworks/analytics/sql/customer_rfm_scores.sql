WITH
-- include sales,
buyers AS (
    SELECT
        user_id,
        max(order_date) AS last_order_at,
        count(*) AS orders_count,
        sum(total_amount)::DECIMAL(22, 2) AS spent
    FROM counted
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS money_score
FROM buyers
