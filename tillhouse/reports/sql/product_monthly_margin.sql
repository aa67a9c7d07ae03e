WITH
-- include unique_rows
,
paid_back AS (
  SELECT order_id, order_item_id, coalesce(sum(refund_amount_usd), 0) AS amount
  FROM refunds GROUP BY ALL
)
SELECT product_id, date_trunc('month', i.created_at)::DATE AS month_start, product_name,
       count(*) AS items_sold, count(amount) AS refunded_items,
       coalesce(sum(price_usd), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(cogs_usd), 0)::DECIMAL(20, 2) AS cogs,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS refunds,
       (revenue - cogs - refunds)::DECIMAL(20, 2) AS net_margin,
       refunded_items / items_sold AS refund_rate
FROM items i JOIN products USING (product_id) LEFT JOIN paid_back USING (order_id, order_item_id)
WHERE i.created_at IS NOT NULL
GROUP BY product_id, month_start, product_name
