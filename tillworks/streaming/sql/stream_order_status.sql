WITH
-- include queue,
-- include restated_orders
SELECT order_id, status, last_request_id FROM restated_orders
