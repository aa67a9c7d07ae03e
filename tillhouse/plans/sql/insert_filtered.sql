SELECT website_session_id, created_at::DATE AS session_date, user_id,
       translate(trim(utm_source, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         AS source,
       utm_campaign, device_type
FROM website_sessions
WHERE utm_source IS NOT NULL
