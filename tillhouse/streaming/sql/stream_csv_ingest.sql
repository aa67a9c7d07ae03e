WITH
-- include delivered_rows
SELECT target_table AS table_name, count(*) FILTER (is_valid) AS rows_loaded,
       count(DISTINCT id) FILTER (is_valid) AS distinct_ids,
       max(created_at) FILTER (is_valid) AS last_created,
       count(*) FILTER (NOT is_valid) AS rows_quarantined
FROM (SELECT DISTINCT target_table FROM csv_columns) LEFT JOIN delivered USING (target_table)
GROUP BY ALL
