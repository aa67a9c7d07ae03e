SELECT pageview_url, count(*) AS views, count(DISTINCT website_session_id) AS sessions
FROM website_pageviews GROUP BY ALL
