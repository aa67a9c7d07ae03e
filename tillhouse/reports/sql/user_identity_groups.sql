WITH RECURSIVE links AS (
  SELECT DISTINCT unnest([s.user_id, o.user_id]) AS user_id, unnest([o.user_id, s.user_id]) AS other
  FROM website_sessions s JOIN shop_orders o USING (website_session_id)
  WHERE s.user_id <> o.user_id
),
reachable (user_id, origin) AS (
  SELECT user_id, user_id FROM links GROUP BY user_id HAVING user_id < min(other)
  UNION
  SELECT other, origin FROM reachable JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY user_id
