SELECT 'order' AS kind, order_id, created_at, price_usd AS amount FROM shop_orders
UNION ALL
SELECT 'refund', order_id, created_at, -refund_amount_usd FROM order_item_refunds
