WITH
-- include unique_rows
,
earned AS (
  SELECT utm_source, product_id, product_name, count(*) AS items_sold,
         coalesce(sum(i.price_usd), 0)::DECIMAL(20, 2) AS revenue
  FROM items i
  JOIN products USING (product_id)
  JOIN placed USING (order_id)
  JOIN sessions USING (website_session_id)
  WHERE utm_source IS NOT NULL
  GROUP BY ALL
)
SELECT utm_source,
       (row_number() OVER (PARTITION BY utm_source ORDER BY revenue DESC, product_id))::INT
         AS place,
       product_id, product_name, items_sold, revenue
FROM earned
QUALIFY place <= 3
