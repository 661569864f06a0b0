WITH
-- include sales,
latest AS (
    FROM reviews
    WHERE rating BETWEEN 1 AND 5
    QUALIFY row_number()
        OVER (PARTITION BY product_id, user_id ORDER BY created_at DESC NULLS LAST, review_id DESC) = 1
),
kept AS (
    SELECT product_id, rating, if(EXISTS (
        FROM sold
        WHERE user_id = latest.user_id AND product_id = latest.product_id
            AND qty > 0 AND order_date <= latest.created_at
    ), rating, NULL) AS verified
    FROM latest
)
SELECT
    product_id,
    count(*) AS reviewers,
    (((20000 * sum(rating) + count(*)) // (2 * count(*)))::BIGINT * 0.0001)::DECIMAL(7, 4) AS avg_rating,
    count(verified) AS verified_reviewers,
    (((20000 * sum(verified) + count(verified)) // (2 * count(verified)))::BIGINT * 0.0001)
        ::DECIMAL(7, 4) AS verified_avg_rating
FROM kept
GROUP BY product_id
