WITH
-- include delivered_rows
,
final_rows AS (
  SELECT DISTINCT website_pageview_id, created_at, false AS is_added FROM website_pageviews
  UNION ALL
  SELECT id, created_at, true FROM delivered
  WHERE target_table = 'website_pageviews' AND is_first
    AND id NOT IN (SELECT website_pageview_id FROM website_pageviews)
)
SELECT created_at::DATE AS view_date, count(*) FILTER (NOT is_added) AS rows_before,
       count(*) FILTER (is_added) AS rows_added, count(*) AS rows_after
FROM final_rows
GROUP BY ALL
