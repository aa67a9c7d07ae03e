WITH visits AS (
  SELECT DISTINCT * FROM website_sessions WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
arrivals AS (
  SELECT user_id, min(created_at) AS arrived_at,
         first(utm_source ORDER BY created_at, website_session_id) AS first_source
  FROM visits GROUP BY user_id
),
first_orders AS (
  SELECT a.*, min(created_at) AS ordered_at
  FROM arrivals a LEFT JOIN shop_orders o ON o.user_id = a.user_id AND created_at >= arrived_at
  GROUP BY ALL
),
outcomes AS (
  SELECT f.*, nullif(count(website_session_id), 0) AS visits_needed
  FROM first_orders f LEFT JOIN visits v ON v.user_id = f.user_id AND created_at <= ordered_at
  GROUP BY ALL
)
SELECT first_source, count(*) AS users, count(ordered_at) AS buyers,
       median((epoch_us(ordered_at) - epoch_us(arrived_at)) / 3.6e9) AS median_hours,
       avg(visits_needed) AS mean_sessions
FROM outcomes
GROUP BY first_source
