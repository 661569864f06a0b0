WITH
-- include sales
SELECT
    product_id, product_name, price, category_name,
    list_filter(images, lambda image: image.is_primary)[1].image_url AS image_url,
    stock::BIGINT - coalesce(reserved, 0) AS available,
    (SELECT coalesce(sum(qty), 0)::BIGINT FROM sold WHERE product_id = products.product_id) AS units_sold,
    (SELECT count(DISTINCT view_id) FROM product_views WHERE product_id = products.product_id) AS views,
    (SELECT count(*) FROM reviews WHERE product_id = products.product_id) AS reviews_count
FROM products LEFT JOIN categories USING (category_id) LEFT JOIN inventory USING (product_id)
