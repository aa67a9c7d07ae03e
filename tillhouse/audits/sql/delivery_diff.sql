WITH
-- include delivered_rows
,
-- include stored_rows
,
compared AS (
  SELECT target_table AS table_name, d.id AS row_id, s.id IS NULL AS is_new,
         string_agg(column_name, ',' ORDER BY position)
           FILTER (s.id IS NOT NULL AND d.v[position] IS DISTINCT FROM s.v[position])
           AS changed_columns
  FROM delivered d
  JOIN csv_columns USING (target_table)
  LEFT JOIN (SELECT DISTINCT * FROM stored) s ON s.table_name = target_table AND s.id = d.id
  WHERE is_last
  GROUP BY target_table, d.id, s.id
)
SELECT table_name, row_id,
       CASE WHEN is_new THEN 'new' WHEN changed_columns IS NULL THEN 'same'
            ELSE 'changed' END AS status,
       changed_columns
FROM compared
