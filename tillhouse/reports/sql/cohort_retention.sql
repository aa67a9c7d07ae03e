WITH visits AS (
  SELECT user_id, created_at,
         date_trunc('month', min(created_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
  FROM website_sessions WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, created_at)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
