WITH
-- include delivered_rows
SELECT target_table AS table_name, id AS key_value,
       IF(id IS NULL, 'null_key', 'duplicate_key') AS violation,
       count(*) AS row_count, count(DISTINCT v) AS versions, min(record_id) AS first_record_id
FROM delivered
WHERE is_readable
GROUP BY target_table, id
HAVING id IS NULL OR count(*) > 1
