WITH texts AS (
    SELECT
        lower(trim(query_text, ' ')) AS text,
        count(*) AS searches,
        count(*) FILTER (result_count = 0) AS misses,
        count(*) FILTER (result_count > 0) AS hits
    FROM (SELECT DISTINCT * FROM product_search_logs)
    WHERE trim(query_text, ' ') != '' AND result_count IS NOT NULL
    GROUP BY ALL
),
failing AS (FROM texts WHERE misses = searches),
working AS (FROM texts WHERE 2 * hits > searches),
-- DuckDB's edit distance counts bytes, so it only narrows the pairs down.
near AS MATERIALIZED (
    SELECT failing.text AS typed, working.text AS meant, working.searches AS uses
    FROM failing JOIN working ON abs(length(failing.text) - length(working.text)) <= 1
    WHERE levenshtein(failing.text, working.text) <= 4
),
best AS (
    FROM (SELECT *, unnest(generate_series(0, least(length(typed), length(meant)))) AS kept FROM near)
    WHERE left(typed, kept) = left(meant, kept) AND (
        substr(typed, kept + 2) IN (substr(meant, kept + 2), substr(meant, kept + 1))
        OR substr(typed, kept + 1) = substr(meant, kept + 2)
    )
    QUALIFY row_number() OVER (PARTITION BY typed ORDER BY uses DESC, meant) = 1
)
SELECT text AS query_text, searches, meant AS suggestion
FROM failing LEFT JOIN best ON typed = text
