WITH seen AS (
    SELECT DISTINCT * FROM product_views WHERE session_id IS NOT NULL AND viewed_at IS NOT NULL
),
marked AS (
    SELECT *, viewed_at > lag(viewed_at) OVER in_time + INTERVAL 30 MINUTE AS after_silence
    FROM seen
    WINDOW in_time AS (PARTITION BY session_id ORDER BY viewed_at, view_id)
),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER in_time AS visit
    FROM marked
    WINDOW in_time AS (PARTITION BY session_id ORDER BY viewed_at, view_id)
)
SELECT
    session_id,
    min(viewed_at) AS started_at,
    max(viewed_at) AS ended_at,
    count(*) AS views,
    count(DISTINCT product_id) AS products_viewed,
    min(user_id) AS user_id
FROM numbered
GROUP BY session_id, visit
