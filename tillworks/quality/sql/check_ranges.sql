SELECT
    'reviews' AS table_name,
    'range' AS rule,
    'rating' AS column_name,
    review_id AS row_key,
    rating::INTEGER AS bad_value
FROM reviews
WHERE rating < 1 OR rating > 5
