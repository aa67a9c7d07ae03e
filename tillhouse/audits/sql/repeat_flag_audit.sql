SELECT website_session_id, user_id, row_number() OVER history AS session_no, is_repeat_session,
       (session_no > 1)::INT AS expected_flag,
       lag(website_session_id) OVER history AS previous_session_id
FROM (SELECT DISTINCT * FROM website_sessions)
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY created_at, website_session_id)
QUALIFY is_repeat_session IS DISTINCT FROM expected_flag
