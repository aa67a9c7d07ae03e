SELECT primary_product_id,
       (sign(units) * ((200 * abs(units) + n) // nullif(2 * n, 0)) * 0.01)::DECIMAL(20, 2)
         AS items_per_order
FROM (
  SELECT primary_product_id, sum(items_purchased) AS units, count(items_purchased) AS n
  FROM shop_orders GROUP BY ALL
)
