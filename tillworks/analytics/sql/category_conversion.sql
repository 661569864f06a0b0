WITH
-- include sales,
seen AS (
    SELECT user_id, product_id, min(viewed_at) AS seen_at
    FROM product_views
    WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
    GROUP BY ALL
),
bought AS (
    SELECT *, (
        SELECT min(order_date) FROM sold
        WHERE user_id = seen.user_id AND product_id = seen.product_id AND qty > 0 AND order_date >= seen_at
    ) AS bought_at
    FROM seen
),
funnel AS (
    SELECT category_id, seen_at, bought_at, EXISTS (
        FROM reviews
        WHERE user_id = bought.user_id AND product_id = bought.product_id
            AND reviews.created_at >= bought_at
    ) AS wrote
    FROM bought JOIN products USING (product_id)
)
SELECT
    category_id,
    count(seen_at) AS viewed,
    count(bought_at) AS ordered,
    count(*) FILTER (wrote) AS reviewed,
    count(bought_at) / nullif(count(seen_at), 0) AS conversion
FROM categories LEFT JOIN funnel USING (category_id)
GROUP BY category_id
