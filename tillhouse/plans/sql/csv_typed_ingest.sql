WITH
-- include delivered_rows
SELECT record_id, typed.* FROM delivered_sessions WHERE is_readable
