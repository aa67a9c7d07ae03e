SELECT DISTINCT order_id, order_item_id, product_name, price_usd,
       order_item_refund_id, refund_amount_usd
FROM order_items
JOIN products USING (product_id)
LEFT JOIN order_item_refunds USING (order_id, order_item_id)
