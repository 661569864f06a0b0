WITH
new_lines AS (FROM order_items),
-- include depleted
SELECT
    product_id,
    inventory.stock,
    list_sum(taken)::BIGINT AS units_ordered,
    depleted.stock - (inventory.stock - units_ordered) AS shortfall
FROM inventory JOIN depleted USING (product_id) JOIN quantities USING (product_id)
WHERE shortfall > 0
