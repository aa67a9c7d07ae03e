WITH
-- include unique_rows
SELECT date_trunc('hour', p.created_at) AS hour_start, device_type, count(*) AS total_pageviews,
       count(DISTINCT website_session_id) AS total_sessions,
       ((200 * total_pageviews + total_sessions) // (2 * total_sessions) * 0.01)::DECIMAL(20, 2)
         AS avg_pv
FROM pageviews p JOIN sessions USING (website_session_id)
WHERE p.created_at IS NOT NULL
GROUP BY hour_start, device_type
