WITH totals AS (
    SELECT product_id, sum(rating) AS total, count(rating) AS rated, count(*) AS written
    FROM reviews
    GROUP BY ALL
)
SELECT
    product_id,
    product_name,
    (sign(total) * ((20000 * abs(total) + rated) // (2 * rated))::BIGINT * 0.0001)::DECIMAL(7, 4)
        AS avg_rating,
    coalesce(written, 0) AS reviews_count
FROM products LEFT JOIN totals USING (product_id)
ORDER BY avg_rating DESC NULLS LAST, product_id
