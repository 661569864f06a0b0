WITH
-- include checkouts
SELECT request_id, order_id, cart_id, user_id, line_count, total_amount FROM new_orders
