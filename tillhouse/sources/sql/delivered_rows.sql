-- Common table expressions: the delivery cell by cell, record by record, and as typed rows.
csv_columns AS (
  SELECT target_table, generate_subscripts(specs, 1) AS position, unnest(specs) AS spec,
         split_part(spec, ' ', 1) AS column_name, split_part(spec, ' ', 2) AS kind,
         TRY_CAST(split_part(spec, ' ', 3) AS INT) AS size_limit
  FROM (VALUES
    ('products', ['product_id id 10', 'created_at time', 'product_name text 200']),
    ('website_sessions', ['website_session_id id 10', 'created_at time', 'user_id id 10',
                          'is_repeat_session int 1', 'utm_source text 100', 'utm_campaign text 100',
                          'utm_content text 100', 'device_type text 50', 'http_referer text 200']),
    ('website_pageviews', ['website_pageview_id id 10', 'created_at time',
                           'website_session_id id 10', 'pageview_url text 200']),
    ('shop_orders', ['order_id id 10', 'created_at time', 'website_session_id id 10',
                     'user_id id 10', 'primary_product_id id 10', 'items_purchased int 10',
                     'price_usd money', 'cogs_usd money']),
    ('order_items', ['order_item_id id 10', 'created_at time', 'order_id id 10', 'product_id id 10',
                     'is_primary_item int 1', 'price_usd money', 'cogs_usd money']),
    ('order_item_refunds', ['order_item_refund_id id 10', 'created_at time', 'order_item_id id 10',
                            'order_id id 10', 'refund_amount_usd money'])
  ) AS declared (target_table, specs)
),
split_records AS (
  SELECT *, list_transform(
              regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
              lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
  FROM csv_records
),
cells AS (
  SELECT record_id, target_table, file_name, record_no, raw_text, position, column_name,
         fields[position] AS field,
         CASE
           WHEN kind = 'text' THEN nullif(field, '')
           WHEN kind = 'id' AND regexp_full_match(field, ' *[+-]?[0-9]+ *')
             THEN TRY_CAST(trim(field) AS BIGINT)::TEXT
           WHEN kind = 'int' AND regexp_full_match(field, ' *[+-]?[0-9]+ *')
             THEN TRY_CAST(trim(field) AS INT)::TEXT
           WHEN kind = 'money' AND regexp_full_match(field, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                AND abs(TRY_CAST(trim(field) AS DECIMAL(18, 2))) < 100000000
             THEN TRY_CAST(trim(field) AS DECIMAL(18, 2))::TEXT
           WHEN kind = 'time' AND field NOT LIKE '0000%' AND regexp_full_match(
                  field, '[0-9]{4}(-[0-9]{1,2}){2} ([01]?[0-9]|2[0-3])(:[0-5]?[0-9]){2}')
             THEN try_strptime(field, '%Y-%m-%d %H:%M:%S')::TEXT
         END AS value,
         CASE
           WHEN field IS NULL THEN 1
           WHEN field <> '' AND value IS NULL THEN 2
           WHEN strlen(IF(kind = 'text', value, ltrim(value, '-'))) > size_limit THEN 3
           WHEN position = 1 AND value IS NULL THEN 4
         END AS fault
  FROM split_records JOIN csv_columns USING (target_table)
  WHERE record_no <> 1 AND raw_text <> ''
),
checked AS (
  SELECT record_id, target_table, file_name, record_no, raw_text,
         list(value ORDER BY position) AS v,
         ['short_record', 'bad_value', 'over_limit', 'null_key'][min(fault)] AS reason,
         arg_min(column_name, fault * 100 + position) AS faulty_column,
         arg_min(column_name, position) AS id_column
  FROM cells
  GROUP BY record_id, target_table, file_name, record_no, raw_text
),
delivered AS (
  SELECT *, v[1]::BIGINT AS id, v[2]::TIMESTAMP AS created_at,
         coalesce(reason IN ('over_limit', 'null_key'), true) AS is_readable,
         reason IS NULL AS is_valid,
         reason IS NULL AND record_id = min(record_id) OVER versions AS is_first,
         reason IS NULL AND record_id = max(record_id) OVER versions AS is_last
  FROM checked
  WINDOW versions AS (PARTITION BY target_table, v[1], reason)
),
-- DuckDB may cast before it filters, and so meet the values of other tables.
delivered_sessions AS (
  SELECT record_id, is_readable, is_first, is_last,
         {website_session_id: id, created_at: created_at, user_id: TRY(v[3]::BIGINT),
          is_repeat_session: TRY(v[4]::INT), utm_source: v[5], utm_campaign: v[6],
          utm_content: v[7], device_type: v[8], http_referer: v[9]} AS typed
  FROM delivered
  WHERE target_table = 'website_sessions'
),
delivered_orders AS (
  SELECT record_id, is_readable, is_first, is_last,
         {order_id: id, created_at: created_at, website_session_id: TRY(v[3]::BIGINT),
          user_id: TRY(v[4]::BIGINT), primary_product_id: TRY(v[5]::BIGINT),
          items_purchased: TRY(v[6]::INT), price_usd: TRY(v[7]::DECIMAL(10, 2)),
          cogs_usd: TRY(v[8]::DECIMAL(10, 2))} AS typed
  FROM delivered
  WHERE target_table = 'shop_orders'
)
