WITH
-- include sales,
recent AS (FROM sold WHERE order_date >= TIMESTAMPTZ '2025-08-01 12:00:00+00'),
stocked AS (
    SELECT
        product_id,
        greatest(stock::BIGINT - coalesce(reserved, 0), 0) AS available,
        (SELECT coalesce(sum(qty), 0)::BIGINT FROM recent WHERE product_id = inventory.product_id)
            AS units_30d,
        (SELECT coalesce(sum(quantity), 0)::BIGINT FROM cart_items WHERE product_id = inventory.product_id)
            AS units_in_carts
    FROM inventory
    WHERE stock IS NOT NULL
)
SELECT
    *,
    if(units_30d > 0, available * 30 / units_30d, NULL) AS days_of_cover,
    greatest(units_in_carts - available, 0) AS cart_shortfall
FROM stocked
