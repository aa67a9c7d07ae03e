SELECT product_id, sum(price_usd)::DECIMAL(20, 2) AS revenue, sum(cogs_usd)::DECIMAL(20, 2) AS cogs
FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL
