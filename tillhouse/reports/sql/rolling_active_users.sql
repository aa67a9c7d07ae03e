WITH active AS (
  SELECT DISTINCT user_id, created_at::DATE AS day FROM website_sessions
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
calendar AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date
  FROM active
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM calendar LEFT JOIN active ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
