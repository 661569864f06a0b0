WITH RECURSIVE
logins AS (SELECT DISTINCT user_id, session_id FROM product_views WHERE user_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id AS reached, b.user_id AS neighbour
    FROM logins AS a JOIN logins AS b USING (session_id)
),
reach (user_id, reached) AS (
    SELECT user_id, user_id FROM logins
    UNION
    SELECT user_id, neighbour FROM reach JOIN links USING (reached)
)
SELECT user_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY ALL
