WITH
-- include unique_rows
,
monthly AS (
  SELECT utm_source, date_trunc('month', s.created_at)::DATE AS month_start,
         count(DISTINCT website_session_id) AS sessions, count(order_id) AS orders
  FROM sessions s LEFT JOIN placed USING (website_session_id)
  WHERE utm_source IS NOT NULL AND s.created_at IS NOT NULL
  GROUP BY ALL
)
SELECT m.*,
       ((20000 * m.orders + m.sessions) // (2 * m.sessions) * 0.01)::DECIMAL(20, 2) AS conv_rate,
       m.sessions / sum(m.sessions) OVER (PARTITION BY m.month_start) AS session_share,
       coalesce(p.sessions, 0) AS previous_sessions,
       (m.sessions - p.sessions) / p.sessions AS growth
FROM monthly m
LEFT JOIN monthly p
  ON p.utm_source = m.utm_source AND p.month_start + INTERVAL 1 MONTH = m.month_start
