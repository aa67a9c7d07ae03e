WITH
-- include page_steps
SELECT pageview_url AS landing_url, count(*) AS sessions,
       count(*) FILTER (next_url IS NULL) AS bounces,
       count(*) FILTER (website_session_id IN (SELECT website_session_id FROM shop_orders))
         AS ordering_sessions,
       bounces / sessions AS bounce_rate,
       count(*) FILTER (website_session_id IN (SELECT website_session_id FROM shop_orders))
         / sessions
         AS order_rate
FROM steps
WHERE place = 1
GROUP BY pageview_url
