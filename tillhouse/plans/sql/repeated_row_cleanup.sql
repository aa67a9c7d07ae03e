WITH
-- include stored_rows
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS rows_before, count(id) AS rows_after,
       count(*) FILTER (copies > 1) AS repeated_ids, coalesce(max(copies), 0) AS most_copies
FROM fact_tables
LEFT JOIN (SELECT table_name, id, count(*) AS copies FROM stored GROUP BY ALL) USING (table_name)
GROUP BY ALL
