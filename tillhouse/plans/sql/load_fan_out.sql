WITH targets (layout_key) AS (VALUES ('website_session_id'), ('order_id'), ('user_id')),
per_key AS (
  SELECT layout_key, key_value, count(*) AS n, sum(price_usd) AS amount
  FROM (
    SELECT unnest(['website_session_id', 'order_id', 'user_id']) AS layout_key,
           unnest([website_session_id, order_id, user_id]) AS key_value, price_usd
    FROM shop_orders
  )
  GROUP BY ALL
)
SELECT layout_key, coalesce(sum(n), 0)::BIGINT AS row_count, count(key_value) AS distinct_keys,
       coalesce(max(n) FILTER (key_value IS NULL), 0) AS null_key_rows,
       coalesce(max(n) FILTER (key_value IS NOT NULL), 0) AS largest_key_rows,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM targets LEFT JOIN per_key USING (layout_key)
GROUP BY ALL
