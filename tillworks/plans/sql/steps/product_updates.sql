product_updates AS (
    SELECT
        *,
        doc IS NOT NULL
            AND ('price' NOT IN given OR coalesce(abs(amounts['price']) < 100000000, false))
            AND coalesce(length(doc ->> 'brand'), 0) <= 100
            AND (category_id IS NULL OR category_id IN (SELECT category_id FROM categories))
            AS applies
    FROM queue
    WHERE verb = 'update' AND entity = 'products'
)
