SELECT
    product_id,
    len(list_filter(products.images, lambda image: image IS NOT NULL)) AS images,
    len(list_filter(products.images, lambda image: image.is_primary)) AS primary_images
FROM products
WHERE list_count(products.images) > 0 AND primary_images != 1
