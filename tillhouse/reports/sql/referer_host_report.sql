WITH
-- include unique_rows
,
origins AS (
  SELECT website_session_id, utm_source,
         nullif(translate(regexp_extract(http_referer, '://([^/?#:]*)', 1),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host
  FROM sessions
)
SELECT CASE WHEN utm_source IS NOT NULL THEN 'tagged' WHEN host IS NOT NULL THEN 'referred'
            ELSE 'direct' END AS traffic_type,
       host, count(DISTINCT website_session_id) AS sessions, count(order_id) AS orders,
       ((20000 * orders + sessions) // (2 * sessions) * 0.01)::DECIMAL(20, 2) AS conv_rate
FROM origins LEFT JOIN placed USING (website_session_id)
GROUP BY traffic_type, host
