WITH
-- include unique_rows
,
entries AS (
  SELECT created_at::DATE AS ledger_date, order_id, price_usd, NULL AS paid_back FROM placed
  UNION ALL
  SELECT created_at::DATE, NULL, NULL, refund_amount_usd FROM refunds
),
calendar AS (
  SELECT unnest(generate_series(min(ledger_date), max(ledger_date), INTERVAL 1 DAY))::DATE
           AS ledger_date
  FROM entries
),
daily AS (
  SELECT ledger_date, count(order_id) AS orders,
         coalesce(sum(price_usd), 0)::DECIMAL(20, 2) AS revenue,
         coalesce(sum(paid_back), 0)::DECIMAL(20, 2) AS refunds,
         (revenue - refunds)::DECIMAL(20, 2) AS net
  FROM calendar LEFT JOIN entries USING (ledger_date)
  GROUP BY ledger_date
)
SELECT *, (sum(net) OVER (ORDER BY ledger_date ROWS 6 PRECEDING))::DECIMAL(20, 2) AS net_7d,
       (sum(net) OVER (ORDER BY ledger_date))::DECIMAL(20, 2) AS net_to_date
FROM daily
