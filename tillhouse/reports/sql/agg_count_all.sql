SELECT count(*) AS row_count FROM website_pageviews
