-- Common table expression: every row of the six tables, with its values as a list of text.
stored (table_name, id, created_at, layout_key, key_value, v) AS (
  SELECT 'products', product_id, created_at, NULL, NULL, [UNPACK(COLUMNS(*)::TEXT)]
  FROM products
  UNION ALL
  SELECT 'website_sessions', website_session_id, created_at,
         'website_session_id', website_session_id, [UNPACK(COLUMNS(*)::TEXT)]
  FROM website_sessions
  UNION ALL
  SELECT 'website_pageviews', website_pageview_id, created_at,
         'website_session_id', website_session_id, [UNPACK(COLUMNS(*)::TEXT)]
  FROM website_pageviews
  UNION ALL
  SELECT 'shop_orders', order_id, created_at,
         'website_session_id', website_session_id, [UNPACK(COLUMNS(*)::TEXT)]
  FROM shop_orders
  UNION ALL
  SELECT 'order_items', order_item_id, created_at, 'order_id', order_id, [UNPACK(COLUMNS(*)::TEXT)]
  FROM order_items
  UNION ALL
  SELECT 'order_item_refunds', order_item_refund_id, created_at,
         'order_id', order_id, [UNPACK(COLUMNS(*)::TEXT)]
  FROM order_item_refunds
),
all_tables (table_name, layout_key) AS (
  VALUES ('products', NULL), ('website_sessions', 'website_session_id'),
         ('website_pageviews', 'website_session_id'), ('shop_orders', 'website_session_id'),
         ('order_items', 'order_id'), ('order_item_refunds', 'order_id')
),
fact_tables AS (SELECT table_name FROM all_tables WHERE table_name <> 'products')
