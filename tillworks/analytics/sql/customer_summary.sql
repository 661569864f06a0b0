WITH
-- include sales,
buying AS (
    SELECT user_id, count(*) AS placed, sum(total_amount) AS total,
        min(order_date) AS first_order_at, max(order_date) AS last_order_at
    FROM counted
    GROUP BY ALL
)
SELECT
    user_id,
    coalesce(placed, 0) AS orders_count,
    coalesce(total, 0)::DECIMAL(22, 2) AS spent,
    first_order_at,
    last_order_at,
    (SELECT count(*) FROM cart_items WHERE cart_id = account.cart_id) AS cart_lines,
    (SELECT count(*) FROM reviews WHERE user_id = account.user_id) AS reviews_count,
    (SELECT count(DISTINCT view_id) FROM product_views WHERE user_id = account.user_id) AS views,
    (SELECT count(DISTINCT search_id) FROM product_search_logs WHERE user_id = account.user_id)
        AS searches
FROM shop_users AS account LEFT JOIN buying USING (user_id)
