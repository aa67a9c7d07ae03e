WITH
-- include stored_rows
,
dated AS (
  SELECT table_name, id, created_at::DATE AS activity_date
  FROM stored JOIN fact_tables USING (table_name)
),
calendar AS (
  SELECT table_name,
         unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE
           AS activity_date
  FROM dated GROUP BY table_name
)
SELECT table_name, activity_date, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
       IF(count(*) OVER week = 7, avg(count(DISTINCT id)) OVER week, NULL) AS prior_week_mean,
       distinct_ids / nullif(prior_week_mean, 0) AS volume_ratio
FROM calendar LEFT JOIN dated USING (table_name, activity_date)
GROUP BY table_name, activity_date
WINDOW week AS (
  PARTITION BY table_name ORDER BY activity_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
