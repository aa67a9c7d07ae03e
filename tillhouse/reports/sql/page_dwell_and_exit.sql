WITH
-- include page_steps
SELECT pageview_url, count(*) AS views, count(*) FILTER (dwell IS NULL) AS exits,
       exits / views AS exit_rate, avg(dwell) AS mean_dwell, median(dwell) AS median_dwell
FROM (SELECT *, (epoch_us(next_at) - epoch_us(created_at)) / 1e6 AS dwell FROM steps)
GROUP BY pageview_url
