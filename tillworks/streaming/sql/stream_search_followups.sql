SELECT
    search_id,
    count(DISTINCT view_id) AS views_after,
    first(view_id ORDER BY viewed_at, view_id) AS first_view_id,
    first(product_id ORDER BY viewed_at, view_id) AS first_product_id
FROM product_search_logs AS search
LEFT JOIN product_views AS seen
    ON seen.user_id = search.user_id AND viewed_at BETWEEN searched_at AND searched_at + INTERVAL 5 MINUTE
WHERE search.user_id IS NOT NULL AND searched_at IS NOT NULL
GROUP BY search_id
