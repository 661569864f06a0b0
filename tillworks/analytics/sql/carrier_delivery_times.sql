WITH
-- include nested_entities,
grouped AS (
    SELECT
        lower(carrier) AS carrier,
        strftime(shipped_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
        count(*) AS parcels,
        count(*) FILTER (delivered_at >= shipped_at) AS delivered,
        list_sort(
            list((epoch_us(delivered_at) - epoch_us(shipped_at)) // 1000000)
            FILTER (delivered_at >= shipped_at)
        ) AS transits
    FROM shipments
    WHERE shipped_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (transits),
    transits[(delivered + 1) // 2] AS median_seconds,
    transits[(9 * delivered + 9) // 10] AS p90_seconds
FROM grouped
