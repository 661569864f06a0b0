WITH RECURSIVE
-- include sales,
members AS MATERIALIZED (SELECT DISTINCT order_id, product_id FROM sold WHERE qty > 0),
needed AS MATERIALIZED (SELECT greatest(5, count(DISTINCT order_id) / 5000) FROM members),
frequent (products, holders) AS (
    SELECT [product_id], list(order_id) FROM members GROUP BY product_id HAVING count(*) >= (FROM needed)
    UNION ALL
    SELECT list_append(products, product_id), list(order_id)
    FROM (SELECT products, unnest(holders) AS order_id FROM frequent) JOIN members USING (order_id)
    WHERE product_id > products[-1]
    GROUP BY products, product_id
    HAVING count(*) >= (FROM needed)
)
SELECT
    array_to_string(products, ',') AS product_ids,
    len(products)::INTEGER AS set_size,
    len(holders) AS baskets
FROM frequent
WHERE len(products) >= 2
