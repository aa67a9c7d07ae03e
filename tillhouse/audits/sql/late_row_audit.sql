WITH
-- include stored_rows
,
lags AS (
  SELECT table_name, id,
         max(epoch_us(created_at)) OVER (PARTITION BY table_name ORDER BY id) - epoch_us(created_at)
           AS micros
  FROM (SELECT DISTINCT table_name, id, created_at FROM stored WHERE created_at IS NOT NULL)
)
SELECT table_name, count(id) AS timed_rows, count(*) FILTER (micros > 0) AS late_rows,
       count(*) FILTER (micros > 3600e6) AS late_over_hour,
       count(*) FILTER (micros > 86400e6) AS late_over_day,
       coalesce(max(micros) // 1000000, 0) AS max_late_seconds
FROM fact_tables LEFT JOIN lags USING (table_name)
GROUP BY ALL
