SELECT device_type, count(*) AS total_pageviews,
       count(DISTINCT website_session_id) AS total_sessions,
       ((200 * total_pageviews + total_sessions) // (2 * total_sessions) * 0.01)::DECIMAL(20, 2)
         AS avg_pv
FROM website_sessions JOIN website_pageviews USING (website_session_id)
GROUP BY device_type
