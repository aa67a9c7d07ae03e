WITH
-- include stored_rows
,
keyed AS (SELECT table_name, key_value FROM stored),
-- include key_hashes
,
buckets AS (
  SELECT *, unnest(range(bucket_count)) AS bucket
  FROM (SELECT table_name, unnest([2, 16, 128, 1024]) AS bucket_count FROM fact_tables)
),
filled AS (
  SELECT table_name, bucket_count,
         (key_hash % bucket_count + bucket_count) % bucket_count AS bucket,
         count(*) AS n
  FROM (SELECT table_name, key_hash, unnest([2, 16, 128, 1024]) AS bucket_count FROM hashes)
  GROUP BY ALL
)
SELECT table_name, bucket_count, sum(coalesce(n, 0))::BIGINT AS total_rows,
       min(coalesce(n, 0)) AS smallest_bucket, max(coalesce(n, 0)) AS largest_bucket,
       ((2000 * (largest_bucket - smallest_bucket) + total_rows) // greatest(2 * total_rows, 1)
         * 0.1)::DECIMAL(4, 1) AS skew_pct,
       CASE WHEN 10 * bucket_count * largest_bucket < 11 * total_rows THEN 'OK'
            WHEN total_rows > 0 THEN 'SKEW!' END AS verdict
FROM buckets LEFT JOIN filled USING (table_name, bucket_count, bucket)
GROUP BY table_name, bucket_count
