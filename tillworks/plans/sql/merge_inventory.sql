WITH
-- include queue,
usable AS (
    FROM queue
    WHERE entity = 'inventory' AND doc IS NOT NULL
        AND ((doc ->> 'stock') IS NULL OR ints['stock'] IS NOT NULL)
        AND ((doc ->> 'reserved') IS NULL OR ints['reserved'] IS NOT NULL)
),
starts AS (
    SELECT product_id, stock, reserved, last_updated, NULL AS inserted_by FROM inventory
    UNION ALL
    SELECT
        product_id,
        if('stock' IN given, ints['stock'], 0),
        if('reserved' IN given, ints['reserved'], 0),
        TIMESTAMPTZ '2025-08-31 12:00:00+00',
        request_id
    FROM usable SEMI JOIN products USING (product_id) ANTI JOIN inventory USING (product_id)
    WHERE verb = 'insert'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY request_id) = 1
),
-- Every value that each level holds in turn, boxed so that nulls count.
levels AS (
    SELECT
        starts.product_id,
        last_updated,
        list_prepend(
            {'is': stock}, list({'is': ints['stock']} ORDER BY request_id) FILTER ('stock' IN given)
        ) AS stocks,
        list_prepend(
            {'is': reserved},
            list({'is': ints['reserved']} ORDER BY request_id) FILTER ('reserved' IN given)
        ) AS reserves
    FROM starts
    LEFT JOIN usable ON usable.product_id = starts.product_id AND verb = 'update'
        AND (inserted_by IS NULL OR request_id > inserted_by)
    GROUP BY starts.product_id, stock, reserved, last_updated
)
SELECT
    product_id,
    stocks[-1]['is'] AS stock,
    reserves[-1]['is'] AS reserved,
    if(
        list_unique(stocks) > 1 OR list_unique(reserves) > 1,
        TIMESTAMPTZ '2025-08-31 12:00:00+00',
        last_updated
    ) AS last_updated
FROM levels
