SELECT
    review_id,
    min(review_id) OVER (PARTITION BY user_id, product_id, rating, title, body) AS first_review_id,
    user_id,
    product_id
FROM reviews
QUALIFY review_id > first_review_id
