WITH
-- include delivered_rows
SELECT record_id, target_table, file_name, record_no, coalesce(reason, 'duplicate_key') AS reason,
       coalesce(faulty_column, id_column) AS column_name, raw_text
FROM delivered
WHERE NOT is_first
