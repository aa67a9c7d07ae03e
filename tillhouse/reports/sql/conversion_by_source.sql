SELECT utm_source, count(DISTINCT website_session_id) AS sessions,
       count(DISTINCT order_id) AS orders,
       ((20000 * orders + sessions) // (2 * sessions) * 0.01)::DECIMAL(20, 2) AS conv_rate
FROM website_sessions LEFT JOIN shop_orders USING (website_session_id)
WHERE utm_source IS NOT NULL
GROUP BY utm_source
