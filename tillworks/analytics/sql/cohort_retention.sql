WITH
-- include sales,
placed AS (
    SELECT
        user_id,
        total_amount,
        order_date AT TIME ZONE 'UTC' AS time,
        min(order_date AT TIME ZONE 'UTC') OVER (PARTITION BY user_id) AS joined
    FROM counted
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
),
cells AS (
    SELECT
        strftime(joined, '%Y-%m') AS cohort_month,
        date_diff('month', joined, time)::INTEGER AS months_since,
        count(DISTINCT user_id) AS buyers,
        sum(total_amount)::DECIMAL(22, 2) AS revenue
    FROM placed
    GROUP BY ALL
)
SELECT cells.*, sizes.buyers AS cohort_size, cells.buyers / sizes.buyers AS retention
FROM cells JOIN cells AS sizes ON sizes.cohort_month = cells.cohort_month AND sizes.months_since = 0
