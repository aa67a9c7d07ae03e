SELECT website_session_id, website_pageview_id, p.created_at, pageview_url, device_type
FROM website_pageviews p JOIN (SELECT DISTINCT * FROM website_sessions) USING (website_session_id)
