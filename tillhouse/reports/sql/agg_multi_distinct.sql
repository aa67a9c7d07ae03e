SELECT utm_source, count(DISTINCT website_session_id) AS sessions, count(DISTINCT user_id) AS users
FROM website_sessions GROUP BY ALL
