WITH
-- include stored_rows
SELECT table_name, (row_number() OVER ranking)::INT AS place, key_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share,
       sum(count(*)) OVER ranking / sum(count(*)) OVER (PARTITION BY table_name) AS cumulative_share
FROM stored JOIN fact_tables USING (table_name)
GROUP BY table_name, key_value
WINDOW ranking AS (PARTITION BY table_name ORDER BY count(*) DESC, key_value NULLS LAST)
QUALIFY place <= 10
