WITH baskets AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders,
         count(DISTINCT order_id) OVER () AS all_orders
  FROM (SELECT DISTINCT order_id, product_id FROM order_items)
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id, b.product_id AS with_product_id, count(*) AS orders_both,
       orders_both / a.product_orders AS confidence,
       confidence * a.all_orders / b.product_orders AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.product_orders, b.product_orders, a.all_orders
