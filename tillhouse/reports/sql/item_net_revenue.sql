WITH
-- include unique_rows
SELECT order_item_id, order_id, product_id, product_name, o.user_id, utm_source, i.price_usd,
       count(order_item_refund_id) AS refund_count,
       coalesce(sum(refund_amount_usd), 0)::DECIMAL(20, 2) AS refunded,
       (i.price_usd - refunded)::DECIMAL(20, 2) AS net_revenue
FROM items i
LEFT JOIN refunds USING (order_id, order_item_id)
LEFT JOIN products USING (product_id)
LEFT JOIN placed o USING (order_id)
LEFT JOIN sessions USING (website_session_id)
GROUP BY order_item_id, order_id, product_id, product_name, o.user_id, utm_source, i.price_usd
