WITH
-- include delivered_rows
,
-- include stored_rows
,
sizes AS (
  SELECT target_table, column_name, size_limit,
         strlen(IF(kind = 'text', v[position], ltrim(v[position], '-'))) AS size
  FROM csv_columns LEFT JOIN stored ON table_name = target_table
  WHERE size_limit IS NOT NULL
)
SELECT target_table AS table_name, column_name, size_limit, count(size) AS checked_values,
       count(*) FILTER (size > size_limit) AS violations, max(size)::INT AS max_size
FROM sizes
GROUP BY ALL
