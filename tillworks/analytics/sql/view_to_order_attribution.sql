WITH
-- include sales
SELECT
    order_item_id,
    sold.product_id,
    view_id,
    session_id,
    (epoch_us(order_date) - epoch_us(viewed_at)) // 1000000 AS seconds_to_order
FROM sold
LEFT JOIN product_views AS seen
    ON seen.user_id = sold.user_id AND seen.product_id = sold.product_id
    AND viewed_at BETWEEN order_date - INTERVAL 168 HOUR AND order_date
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY viewed_at DESC, view_id DESC) = 1
