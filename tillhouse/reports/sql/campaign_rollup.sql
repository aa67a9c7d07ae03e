WITH
-- include unique_rows
SELECT (3 - bit_count(grouping(utm_source, utm_campaign, utm_content)))::INT AS depth,
       utm_source, utm_campaign, utm_content,
       count(DISTINCT website_session_id) AS sessions, count(DISTINCT s.user_id) AS users,
       count(order_id) AS orders, coalesce(sum(price_usd), 0)::DECIMAL(20, 2) AS revenue,
       ((20000 * orders + sessions) // (2 * sessions) * 0.01)::DECIMAL(20, 2) AS conv_rate
FROM sessions s LEFT JOIN placed USING (website_session_id)
GROUP BY ROLLUP (utm_source, utm_campaign, utm_content)
HAVING count(*) > 0
