SELECT order_id, shop_orders.user_id, address_id, addresses.user_id AS address_owner_id
FROM shop_orders JOIN addresses USING (address_id)
WHERE shop_orders.user_id != addresses.user_id
