WITH
-- include queue,
-- include product_updates,
latest AS (
    SELECT
        product_id,
        arg_max(category_id, request_id) FILTER (applies) AS new_category,
        arg_max([doc ->> 'brand'], request_id) FILTER (applies AND 'brand' IN given) AS new_brand,
        arg_max(amounts['price'], request_id) FILTER (applies) AS new_price,
        count(*) FILTER (applies) AS applied,
        count(*) FILTER (NOT applies) AS rejected
    FROM product_updates
    GROUP BY product_id
)
SELECT
    product_id,
    coalesce(new_category, category_id) AS category_id,
    coalesce(new_brand, [brand])[1] AS brand,
    coalesce(new_price, price)::DECIMAL(10, 2) AS price,
    applied,
    rejected
FROM products JOIN latest USING (product_id)
