WITH
-- include queue,
offered AS (
    SELECT
        request_id,
        cart_id,
        product_id,
        if('quantity' IN given, ints['quantity'], 1) AS quantity,
        try_cast(amounts['unit_price'] AS DECIMAL(10, 2)) AS unit_price,
        doc
    FROM queue
    WHERE verb = 'insert' AND entity = 'cart_items'
),
checked AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN cart_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL THEN 'invalid'
        WHEN NOT EXISTS (FROM shop_users WHERE cart_id = offered.cart_id)
            OR product_id NOT IN (SELECT product_id FROM products) THEN 'orphan'
        WHEN EXISTS (FROM cart_items WHERE cart_id = offered.cart_id AND product_id = offered.product_id)
            THEN 'duplicate'
        END AS fault
    FROM offered
),
judged AS (
    SELECT
        *,
        fault IS NULL
            AND row_number() OVER (PARTITION BY cart_id, product_id, fault ORDER BY request_id) = 1
            AS is_new
    FROM checked
)
SELECT
    request_id,
    if(is_new, 'inserted', coalesce(fault, 'duplicate')) AS outcome,
    if(is_new, (SELECT coalesce(max(cart_item_id), 0) FROM cart_items), NULL)
        + row_number() OVER (PARTITION BY is_new ORDER BY request_id) AS cart_item_id,
    if(is_new, quantity, NULL) AS quantity,
    if(is_new, unit_price, NULL) AS unit_price
FROM judged
