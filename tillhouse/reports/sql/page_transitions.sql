WITH
-- include page_steps
SELECT pageview_url AS from_url, next_url AS to_url, count(*) AS transitions,
       count(DISTINCT website_session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY pageview_url) AS share
FROM steps
WHERE next_url IS NOT NULL
GROUP BY pageview_url, next_url
