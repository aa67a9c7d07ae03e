WITH
-- include unique_rows
,
history (user_id, kind_no, kind, event_id, event_at) AS (
  SELECT user_id, 1, 'session', website_session_id, created_at FROM sessions
  UNION ALL
  SELECT user_id, 2, 'pageview', website_pageview_id, p.created_at
  FROM pageviews p JOIN sessions USING (website_session_id)
  UNION ALL
  SELECT user_id, 3, 'order', order_id, created_at FROM placed
  UNION ALL
  SELECT user_id, 4, 'refund', order_item_refund_id, r.created_at
  FROM refunds r JOIN placed USING (order_id)
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY event_at, kind_no, event_id) AS event_no,
       kind, event_id, event_at
FROM history
WHERE user_id IS NOT NULL AND event_at IS NOT NULL
