SELECT DISTINCT website_session_id, utm_source, order_id, price_usd
FROM website_sessions LEFT JOIN shop_orders USING (website_session_id)
