WITH
-- include unique_rows
,
browsed AS (
  SELECT website_session_id, count(*) AS views,
         list(pageview_url ORDER BY created_at, website_pageview_id)
           FILTER (created_at IS NOT NULL) AS pages,
         (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS duration_seconds
  FROM pageviews GROUP BY ALL
),
bought AS (
  SELECT website_session_id, count(*) AS n, sum(price_usd) AS total FROM placed GROUP BY ALL
)
SELECT website_session_id, created_at, user_id, utm_source, device_type,
       coalesce(views, 0) AS pageviews, pages[1] AS landing_url, pages[-1] AS exit_url,
       duration_seconds, coalesce(n, 0) AS orders, coalesce(total, 0)::DECIMAL(20, 2) AS revenue
FROM sessions
LEFT JOIN browsed USING (website_session_id)
LEFT JOIN bought USING (website_session_id)
