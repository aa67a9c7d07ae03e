SELECT user_id, count(DISTINCT website_session_id) AS sessions, min(created_at) AS first_seen,
       first(utm_source ORDER BY created_at, website_session_id) AS first_source,
       max(created_at) AS last_seen,
       last(device_type ORDER BY created_at, website_session_id) AS last_device
FROM website_sessions
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY user_id
