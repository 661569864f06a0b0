WITH
-- include nested_entities,
parcels AS (
    SELECT
        order_id,
        (min(shipped_at) AT TIME ZONE 'UTC')::DATE AS first_out,
        (max(delivered_at) AT TIME ZONE 'UTC')::DATE AS last_in,
        count(delivered_at) = count(*) AS all_in
    FROM shipments
    GROUP BY ALL
),
staged AS (
    SELECT
        total_amount,
        (order_date AT TIME ZONE 'UTC')::DATE AS placed_on,
        CASE WHEN first_out IS NOT NULL THEN greatest(first_out, placed_on) END AS shipped_on,
        CASE WHEN shipped_on IS NOT NULL AND all_in THEN greatest(last_in, shipped_on) END AS delivered_on,
        CASE lower(status)
            WHEN 'shipped' THEN shipped_on IS NOT NULL
            WHEN 'delivered' THEN delivered_on IS NOT NULL
            ELSE true
        END AS tracked
    FROM shop_orders LEFT JOIN parcels USING (order_id)
    WHERE order_date IS NOT NULL AND lower(status) IN ('processing', 'shipped', 'delivered')
),
days AS (
    SELECT placed_on AS backlog_day FROM staged
    UNION SELECT unnest([shipped_on, delivered_on]) FROM staged WHERE tracked
),
states AS (
    SELECT
        *,
        tracked AND coalesce(shipped_on > backlog_day, true) AS waits,
        tracked AND shipped_on <= backlog_day AND coalesce(delivered_on > backlog_day, true) AS travels
    FROM days JOIN staged ON placed_on <= backlog_day
)
SELECT
    backlog_day,
    count(*) FILTER (tracked AND placed_on = backlog_day) AS placed,
    count(*) FILTER (tracked AND shipped_on = backlog_day) AS shipped,
    count(*) FILTER (tracked AND delivered_on = backlog_day) AS delivered,
    count(*) FILTER (waits) AS awaiting,
    coalesce(sum(total_amount) FILTER (waits), 0)::DECIMAL(22, 2) AS awaiting_value,
    count(*) FILTER (travels) AS in_transit,
    count(*) FILTER (NOT tracked AND placed_on = backlog_day) AS untracked
FROM states
GROUP BY backlog_day
