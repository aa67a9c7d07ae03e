SELECT DISTINCT order_item_refund_id, order_item_id, order_id, product_id, price_usd,
       refund_amount_usd, i.created_at AS sold_at, r.created_at AS refunded_at
FROM order_item_refunds r JOIN order_items i USING (order_id, order_item_id)
WHERE r.created_at BETWEEN i.created_at AND i.created_at + INTERVAL 30 DAY
