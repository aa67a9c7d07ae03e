SELECT website_session_id, device_type, count(*) AS pageviews
FROM (SELECT DISTINCT * FROM website_sessions) JOIN website_pageviews USING (website_session_id)
GROUP BY ALL
