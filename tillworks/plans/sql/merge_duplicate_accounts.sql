WITH RECURSIVE
contacts AS (
    SELECT user_id, 'email' AS kind, lower(strip_accents(email)) AS contact FROM shop_users WHERE email != ''
    UNION ALL
    SELECT user_id, 'phone', lower(strip_accents(phone)) FROM shop_users WHERE phone != ''
),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id AS reached, b.user_id AS neighbour
    FROM contacts AS a JOIN contacts AS b USING (kind, contact)
),
reach (user_id, reached) AS (
    SELECT user_id, user_id FROM shop_users
    UNION
    SELECT user_id, neighbour FROM reach JOIN links USING (reached)
),
accounts AS (
    SELECT user_id, cart_id, min(reached) AS merged_into
    FROM reach JOIN shop_users USING (user_id)
    GROUP BY ALL
),
dropped AS (
    FROM cart_items ANTI JOIN (FROM accounts WHERE user_id = merged_into) USING (cart_id)
)
SELECT
    user_id,
    merged_into,
    (SELECT count(*) FROM addresses WHERE user_id = a.user_id) AS addresses_moved,
    (SELECT count(*) FROM shop_orders WHERE user_id = a.user_id) AS orders_moved,
    (SELECT count(*) FROM reviews WHERE user_id = a.user_id) AS reviews_moved,
    (SELECT count(DISTINCT view_id) FROM product_views WHERE user_id = a.user_id) AS views_moved,
    (SELECT count(DISTINCT search_id) FROM product_search_logs WHERE user_id = a.user_id) AS searches_moved,
    (SELECT count(*) FROM dropped WHERE cart_id = a.cart_id) AS cart_lines_dropped
FROM accounts AS a
WHERE user_id != merged_into
