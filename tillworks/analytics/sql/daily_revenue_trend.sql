WITH
-- include sales,
dated AS (SELECT (order_date AT TIME ZONE 'UTC')::DATE AS order_day, total_amount FROM counted),
calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
    FROM dated
),
daily AS (
    SELECT
        order_day,
        count(total_amount) AS orders_count,
        coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM calendar LEFT JOIN dated USING (order_day)
    GROUP BY ALL
)
SELECT
    *,
    (sum(revenue) OVER (ORDER BY order_day RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(22, 2) AS revenue_7d,
    (sum(revenue) OVER (ORDER BY order_day))::DECIMAL(22, 2) AS revenue_to_date
FROM daily
