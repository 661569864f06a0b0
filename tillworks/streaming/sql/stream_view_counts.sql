SELECT
    (viewed_at AT TIME ZONE 'UTC')::DATE AS view_day,
    product_id,
    count(DISTINCT view_id) AS views,
    count(DISTINCT view_id) FILTER (user_id IS NULL) AS anonymous_views
FROM product_views
WHERE viewed_at IS NOT NULL
GROUP BY ALL
