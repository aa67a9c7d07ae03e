WITH
-- include delivered_rows
,
-- include stored_rows
,
keyed AS (
  SELECT target_table AS table_name, column_name, id, TRY_CAST(v[position] AS BIGINT) AS key_value
  FROM csv_columns LEFT JOIN stored ON stored.table_name = target_table
  WHERE kind = 'id'
),
-- include key_hashes
,
join_columns (table_name, column_name, joins) AS (
  VALUES ('website_sessions', 'website_session_id', 2),
         ('website_pageviews', 'website_session_id', 1),
         ('shop_orders', 'website_session_id', 1), ('shop_orders', 'order_id', 1),
         ('order_items', 'order_id', 2), ('order_items', 'order_item_id', 1),
         ('order_items', 'product_id', 1), ('order_item_refunds', 'order_id', 1),
         ('order_item_refunds', 'order_item_id', 1), ('products', 'product_id', 1)
)
SELECT table_name, column_name, count(DISTINCT key_value) AS distinct_values,
       count(id) - count(key_value) AS null_rows,
       ((2000 * abs(count(id) - 2 * count(id) FILTER (key_hash % 2 = 0)) + count(id))
         // greatest(2 * count(id), 1) * 0.1)::DECIMAL(4, 1) AS skew_pct,
       coalesce(max(joins), 0) AS joins_served
FROM hashes LEFT JOIN join_columns USING (table_name, column_name)
GROUP BY ALL
