WITH
-- include stored_rows
SELECT table_name, count(id) AS row_count
FROM all_tables LEFT JOIN stored USING (table_name)
GROUP BY ALL
ORDER BY table_name
