WITH
-- include nested_entities,
-- include primary_keys,
-- include queue,
checked AS (
    SELECT
        request_id,
        entity,
        doc,
        CASE entity
            WHEN 'addresses' THEN user_id IS NULL
                OR length(doc ->> 'house_no') > 100 OR length(doc ->> 'street') > 255
                OR length(doc ->> 'city') > 100 OR length(doc ->> 'state') > 100
                OR length(doc ->> 'pincode') > 10 OR length(doc ->> 'country') > 50
                OR lower(doc ->> 'address_type') NOT IN ('home', 'office')
            WHEN 'products' THEN category_id IS NULL
                OR (doc ->> 'product_name') IS NULL OR length(doc ->> 'product_name') > 200
                OR amounts['price'] IS NULL OR abs(amounts['price']) >= 100000000
                OR length(doc ->> 'brand') > 100 OR strlen(doc ->> 'description') > 65535
            WHEN 'order_items' THEN order_id IS NULL OR product_id IS NULL OR ints['qty'] IS NULL
                OR amounts['unit_price'] IS NULL OR amounts['total_price'] IS NULL
            WHEN 'payments' THEN order_id IS NULL OR amounts['amount'] IS NULL
                OR coalesce(lower(doc ->> 'payment_method'), '') NOT IN ('upi', 'card', 'netbanking', 'cod')
                OR lower(doc ->> 'payment_status') NOT IN ('initiated', 'success', 'failed', 'refunded')
                OR NOT json_valid(doc ->> 'gateway_response')
            WHEN 'reviews' THEN product_id IS NULL OR user_id IS NULL
                OR coalesce(ints['rating'], 0) NOT BETWEEN 1 AND 5
                OR length(doc ->> 'title') > 255 OR strlen(doc ->> 'body') > 65535
        END AS is_invalid,
        user_id IN (SELECT user_id FROM shop_users) AS has_user,
        category_id IN (SELECT category_id FROM categories) AS has_category,
        product_id IN (SELECT product_id FROM products) AS has_product,
        order_id IN (SELECT order_id FROM shop_orders) AS has_order
    FROM queue
    WHERE verb = 'insert' AND entity IN ('addresses', 'products', 'order_items', 'payments', 'reviews')
),
judged AS (
    SELECT request_id, entity, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN is_invalid THEN 'invalid'
        WHEN CASE entity
            WHEN 'addresses' THEN has_user
            WHEN 'products' THEN has_category
            WHEN 'order_items' THEN has_order AND has_product
            WHEN 'payments' THEN has_order
            WHEN 'reviews' THEN has_product AND has_user
        END THEN 'inserted'
        ELSE 'orphan' END AS outcome
    FROM checked
),
largest AS (SELECT table_name AS entity, max(row_key) AS stored FROM primary_keys GROUP BY ALL)
SELECT
    request_id,
    entity,
    outcome,
    if(outcome = 'inserted', coalesce(stored, 0), NULL)
        + row_number() OVER (PARTITION BY entity, outcome ORDER BY request_id) AS new_key
FROM judged LEFT JOIN largest USING (entity)
