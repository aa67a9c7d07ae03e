WITH
-- include delivered_rows
SELECT record_id, field, value::BIGINT AS website_session_id, fault IS NOT DISTINCT FROM 2 AS failed
FROM cells WHERE target_table = 'website_pageviews' AND column_name = 'website_session_id'
