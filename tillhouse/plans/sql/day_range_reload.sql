WITH
-- include delivered_rows
,
incoming AS (
  SELECT typed.created_at::DATE AS order_date, true AS reloaded, typed.price_usd
  FROM delivered_orders WHERE is_last AND typed.created_at IS NOT NULL
),
earlier AS (
  SELECT created_at::DATE AS order_date, false, price_usd FROM (SELECT DISTINCT * FROM shop_orders)
)
SELECT order_date, reloaded, count(*) AS row_count,
       coalesce(sum(price_usd), 0)::DECIMAL(20, 2) AS revenue
FROM (FROM incoming UNION ALL FROM earlier ANTI JOIN incoming USING (order_date))
GROUP BY ALL
