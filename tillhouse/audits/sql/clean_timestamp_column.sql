WITH
-- include delivered_rows
SELECT record_id, field, value::TIMESTAMP AS created_at, fault IS NOT DISTINCT FROM 2 AS failed
FROM cells WHERE target_table = 'website_pageviews' AND column_name = 'created_at'
