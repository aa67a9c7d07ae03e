SELECT product_name, count(*) AS items_sold, sum(price_usd)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(refund_amount_usd), 0)::DECIMAL(20, 2) AS refunds
FROM order_items
JOIN products USING (product_id)
LEFT JOIN order_item_refunds USING (order_id, order_item_id)
GROUP BY product_name
