SELECT order_id, coalesce(sum(refund_amount_usd), 0)::DECIMAL(20, 2) AS refunds
FROM (SELECT DISTINCT order_id FROM shop_orders)
LEFT JOIN (SELECT DISTINCT * FROM order_item_refunds) USING (order_id)
GROUP BY ALL
