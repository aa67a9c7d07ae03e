WITH
-- include delivered_rows
,
headers AS (
  SELECT target_table, list(column_name ORDER BY position) AS names FROM csv_columns GROUP BY ALL
),
inspected AS (
  SELECT *, record_no <> 1 AND raw_text <> '' AS is_data,
         record_no = 1 AND starts_with(raw_text, chr(65279)) AS is_marked
  FROM split_records JOIN headers USING (target_table)
)
SELECT target_table, file_name, bool_or(is_marked) AS has_bom,
       bool_or(record_no = 1 AND names = list_transform(
         string_split(IF(is_marked, raw_text[2:], raw_text), ','),
         lambda f: IF(f LIKE '"%"', f[2:-2], f))) AS header_matches,
       count(*) FILTER (is_data) AS data_records,
       count(*) FILTER (record_no <> 1 AND raw_text = '') AS blank_lines,
       count(*) FILTER (is_data AND len(fields) < len(names)) AS short_records,
       count(*) FILTER (is_data AND len(fields) > len(names)) AS wide_records
FROM inspected
GROUP BY target_table, file_name
