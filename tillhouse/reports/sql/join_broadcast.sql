SELECT product_id, order_id, order_item_id, price_usd, product_name
FROM order_items JOIN products USING (product_id)
