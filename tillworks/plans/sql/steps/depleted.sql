-- The inventory after subtracting the rows of `new_lines` one at a time.
quantities AS (
    SELECT product_id, list(qty ORDER BY order_item_id) AS taken FROM new_lines GROUP BY ALL
),
depleted AS (
    SELECT
        product_id,
        if(stock IS NULL, NULL, list_reduce(
            list_concat([stock], taken), lambda level, qty: greatest(level - qty, 0)
        )) AS stock,
        if(reserved IS NULL, NULL, list_reduce(
            list_concat([reserved], taken), lambda level, qty: greatest(level - qty, 0)
        )) AS reserved,
        if(taken IS NULL, last_updated, TIMESTAMPTZ '2025-08-31 12:00:00+00') AS last_updated
    FROM inventory LEFT JOIN quantities USING (product_id)
)
