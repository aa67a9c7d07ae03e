SELECT * FROM website_sessions WHERE utm_source IS NOT NULL
