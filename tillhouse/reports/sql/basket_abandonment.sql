WITH abandoned AS (
  SELECT website_session_id, s.user_id, max(p.created_at) AS abandoned_at
  FROM website_sessions s
  JOIN website_pageviews p USING (website_session_id)
  ANTI JOIN shop_orders USING (website_session_id)
  WHERE pageview_url = '/basket' AND p.created_at IS NOT NULL
  GROUP BY ALL
)
SELECT a.*, first(order_id ORDER BY created_at, order_id) AS recovery_order_id,
       min(created_at) AS recovered_at
FROM abandoned a
LEFT JOIN shop_orders o
  ON o.user_id = a.user_id
  AND created_at > abandoned_at AND created_at <= abandoned_at + INTERVAL 7 DAY
GROUP BY ALL
