SELECT DISTINCT * FROM shop_orders ORDER BY created_at NULLS LAST, order_id
