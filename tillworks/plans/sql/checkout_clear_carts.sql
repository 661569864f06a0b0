WITH
-- include checkouts
FROM cart_items ANTI JOIN new_orders USING (cart_id)
