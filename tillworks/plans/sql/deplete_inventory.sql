WITH
new_lines AS (FROM order_items),
-- include depleted
FROM depleted
