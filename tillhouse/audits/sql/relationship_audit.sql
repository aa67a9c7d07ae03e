WITH
-- include stored_rows
,
links (child_table, child_column, position, parent_table) AS (
  VALUES ('website_pageviews', 'website_session_id', 3, 'website_sessions'),
         ('shop_orders', 'website_session_id', 3, 'website_sessions'),
         ('shop_orders', 'primary_product_id', 5, 'products'),
         ('order_items', 'order_id', 3, 'shop_orders'),
         ('order_items', 'product_id', 4, 'products'),
         ('order_item_refunds', 'order_item_id', 3, 'order_items'),
         ('order_item_refunds', 'order_id', 4, 'shop_orders')
),
parents AS (SELECT DISTINCT table_name AS parent_table, id AS link, true AS is_known FROM stored),
families AS (
  SELECT child_table, child_column, parent_table, v[position]::BIGINT AS link,
         count(DISTINCT id) AS n
  FROM links LEFT JOIN stored ON table_name = child_table
  GROUP BY ALL
)
SELECT child_table, child_column, f.parent_table, sum(n)::BIGINT AS child_rows,
       sum(IF(f.link IS NULL, n, 0))::BIGINT AS null_links,
       sum(IF(f.link IS NOT NULL AND is_known IS NULL, n, 0))::BIGINT AS orphan_rows,
       (SELECT count(*) FROM parents p WHERE p.parent_table = f.parent_table) - count(is_known)
         AS childless_parents,
       max(IF(is_known, n, 0)) AS max_children
FROM families f LEFT JOIN parents USING (parent_table, link)
GROUP BY child_table, child_column, f.parent_table
