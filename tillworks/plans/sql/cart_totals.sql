WITH
-- include checkouts
SELECT
    request_id,
    cart_id,
    coalesce(line_count, 0) AS line_count,
    try_cast(total AS DECIMAL(12, 2)) AS total
FROM calls LEFT JOIN filled USING (cart_id)
