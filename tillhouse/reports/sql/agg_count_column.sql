SELECT device_type, count(utm_source) AS tagged, count(http_referer) AS referred
FROM website_sessions GROUP BY ALL
