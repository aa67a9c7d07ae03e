-- Common table expression: each complete pageview with its place in the session and its successor.
steps AS (
  SELECT *, row_number() OVER in_session AS place,
         lead(pageview_url) OVER in_session AS next_url, lead(created_at) OVER in_session AS next_at
  FROM (SELECT DISTINCT * FROM website_pageviews WHERE COLUMNS(*) IS NOT NULL)
  WINDOW in_session AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)
)
