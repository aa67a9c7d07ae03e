SELECT device_type, count(*) AS row_count FROM website_sessions GROUP BY ALL
