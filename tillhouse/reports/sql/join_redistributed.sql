SELECT order_id, website_session_id, count(*) AS items
FROM (SELECT DISTINCT * FROM shop_orders) JOIN order_items USING (order_id)
GROUP BY ALL
