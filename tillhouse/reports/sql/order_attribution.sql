WITH
-- include unique_rows
SELECT order_id, o.user_id, price_usd, count(s.website_session_id) AS touches,
       first(s.website_session_id ORDER BY s.created_at, s.website_session_id) AS first_session_id,
       first(utm_source ORDER BY s.created_at, s.website_session_id) AS first_source,
       last(s.website_session_id ORDER BY s.created_at, s.website_session_id) AS last_session_id,
       last(utm_source ORDER BY s.created_at, s.website_session_id) AS last_source
FROM placed o
LEFT JOIN (FROM sessions WHERE utm_source IS NOT NULL) s
  ON s.user_id = o.user_id AND s.created_at BETWEEN o.created_at - INTERVAL 30 DAY AND o.created_at
GROUP BY order_id, o.user_id, price_usd
