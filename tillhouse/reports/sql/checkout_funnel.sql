WITH RECURSIVE
-- include page_steps
,
reached (website_session_id, device_type, step_no, place) AS (
  SELECT DISTINCT website_session_id, device_type, 0, 0::BIGINT FROM website_sessions
  UNION ALL
  SELECT website_session_id, device_type, step_no + 1, min(s.place)
  FROM reached r JOIN steps s USING (website_session_id)
  WHERE s.place > r.place AND pageview_url LIKE
        ['/product/%', '/basket', '/delivery', '/payment', '/confirmation'][step_no + 1]
  GROUP BY website_session_id, device_type, step_no
),
furthest AS (
  SELECT website_session_id, device_type, max(step_no) AS passed FROM reached GROUP BY ALL
)
SELECT device_type, step_no, count(*) FILTER (passed >= step_no) AS sessions,
       sessions / nullif(count(*) FILTER (passed >= step_no - 1), 0) AS step_rate
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step_no FROM furthest)
GROUP BY device_type, step_no
