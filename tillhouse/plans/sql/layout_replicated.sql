SELECT order_item_id, order_id, product_id, product_name, p.created_at AS launched_at, price_usd
FROM order_items JOIN products p USING (product_id)
