WITH
-- include delivered_rows
SELECT target_table AS table_name, column_name,
       count(record_id) FILTER (field IS NULL) AS missing_fields,
       count(*) FILTER (field = '') AS empty_fields, count(value) AS converted_fields,
       count(*) FILTER (fault = 2) AS failed_fields, max(strlen(field))::INT AS max_bytes
FROM csv_columns LEFT JOIN cells USING (target_table, column_name)
GROUP BY ALL
