WITH lines AS (
    SELECT
        product_id,
        list(order_item_id ORDER BY order_item_id) AS ids,
        list([qty] ORDER BY order_item_id) AS taken
    FROM order_items
    GROUP BY ALL
),
-- Every level that the stock goes through, one line at a time.
histories AS (
    SELECT product_id, ids, list_reduce(
        list_prepend([stock], taken),
        lambda levels, qty: list_append(levels, greatest(levels[-1] - qty[1], 0))
    ) AS levels
    FROM lines JOIN inventory USING (product_id)
    WHERE stock IS NOT NULL
),
movements AS (
    SELECT
        unnest(ids) AS order_item_id,
        product_id,
        unnest(levels[:-2]) AS stock_before,
        unnest(levels[2:]) AS stock_after
    FROM histories
)
SELECT
    order_item_id,
    product_id,
    if(stock_after = 0, 'sold_out', 'low') AS alert,
    stock_before,
    stock_after
FROM movements
WHERE (stock_before > 0 AND stock_after = 0) OR (stock_before >= 10 AND stock_after < 10)
