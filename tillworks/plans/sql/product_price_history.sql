WITH
-- include queue,
-- include product_updates,
prices AS (
    SELECT product_id, price, NULL::BIGINT AS request_id, NULL::TIMESTAMPTZ AS requested_at
    FROM products
    UNION ALL
    SELECT product_id, amounts['price']::DECIMAL(10, 2), request_id, requested_at
    FROM product_updates SEMI JOIN products USING (product_id)
    WHERE applies AND 'price' IN given
),
changes AS (
    FROM prices
    QUALIFY price IS DISTINCT FROM
        lag(price) OVER (PARTITION BY product_id ORDER BY request_id NULLS FIRST)
)
SELECT
    product_id,
    (row_number() OVER history)::INTEGER AS version,
    price,
    request_id AS from_request_id,
    lead(request_id) OVER history AS to_request_id,
    requested_at AS changed_at
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY request_id NULLS FIRST)
