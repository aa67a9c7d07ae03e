SELECT *, 'order_id' AS layout_key FROM shop_orders
