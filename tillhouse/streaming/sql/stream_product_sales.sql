SELECT i.created_at::DATE AS sale_date, product_name, count(*) AS items_sold,
       sum(price_usd)::DECIMAL(20, 2) AS revenue
FROM (SELECT DISTINCT * FROM order_items) i JOIN products USING (product_id)
WHERE i.created_at IS NOT NULL
GROUP BY ALL
