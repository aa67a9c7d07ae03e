WITH
-- include unique_rows
,
paid_back AS (SELECT order_id, sum(refund_amount_usd) AS amount FROM refunds GROUP BY ALL),
buyers AS (
  SELECT user_id, count(*) AS orders, min(created_at) AS first_order_at,
         max(created_at) AS last_order_at, coalesce(sum(price_usd), 0)::DECIMAL(20, 2) AS revenue,
         coalesce(sum(cogs_usd), 0)::DECIMAL(20, 2) AS cogs,
         coalesce(sum(amount), 0)::DECIMAL(20, 2) AS refunds,
         (revenue - cogs - refunds)::DECIMAL(20, 2) AS net_value
  FROM placed LEFT JOIN paid_back USING (order_id)
  WHERE user_id IS NOT NULL
  GROUP BY user_id
)
SELECT *, rank() OVER (ORDER BY net_value DESC) AS value_rank,
       (1 + 10 * (value_rank - 1) // count(*) OVER ())::INT AS value_decile
FROM buyers
