WITH
-- include delivered_rows
SELECT record_id, field, value AS utm_source, false AS failed
FROM cells WHERE target_table = 'website_sessions' AND column_name = 'utm_source'
