WITH moments AS (
  SELECT website_session_id, created_at, count(DISTINCT website_pageview_id) AS views,
         created_at > lag(created_at) OVER (PARTITION BY website_session_id ORDER BY created_at)
                      + INTERVAL 30 MINUTE AS follows_pause
  FROM website_pageviews
  WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY website_session_id, created_at
),
numbered AS (
  SELECT *, count(*) FILTER (follows_pause)
              OVER (PARTITION BY website_session_id ORDER BY created_at)
              AS visit_no
  FROM moments
)
SELECT website_session_id, min(created_at) AS visit_start, max(created_at) AS visit_end,
       sum(views)::BIGINT AS pageviews
FROM numbered
GROUP BY website_session_id, visit_no
