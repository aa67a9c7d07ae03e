WITH
-- include unique_rows
,
matched AS (
  SELECT r.*, i.order_item_id IS NOT NULL AS is_known, i.order_id AS item_order,
         i.created_at AS sold_at, price_usd,
         sum(coalesce(refund_amount_usd, 0))
           OVER (PARTITION BY r.order_item_id ORDER BY order_item_refund_id) AS paid
  FROM refunds r LEFT JOIN items i ON i.order_item_id = r.order_item_id
)
FROM (
  SELECT order_item_refund_id,
         unnest([IF(coalesce(refund_amount_usd, 0) <= 0, 'bad_amount', NULL),
                 IF(NOT is_known, 'unknown_item', NULL),
                 IF(is_known AND order_id IS DISTINCT FROM item_order, 'wrong_order', NULL),
                 IF(created_at < sold_at, 'before_sale', NULL),
                 IF(price_usd < paid, 'over_refunded', NULL)]) AS problem,
         order_item_id, refund_amount_usd
  FROM matched
)
WHERE problem IS NOT NULL
