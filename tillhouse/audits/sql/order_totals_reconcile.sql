WITH
-- include unique_rows
,
summed AS (
  SELECT order_id, count(*) AS item_count,
         coalesce(sum(price_usd), 0)::DECIMAL(20, 2) AS item_price,
         coalesce(sum(cogs_usd), 0)::DECIMAL(20, 2) AS item_cogs
  FROM items WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id,
       CASE WHEN summed.order_id IS NULL THEN 'no_items'
            WHEN placed.order_id IS NULL THEN 'no_order'
            ELSE 'mismatch' END AS problem,
       items_purchased AS stated_count, item_count, price_usd AS stated_price, item_price,
       cogs_usd AS stated_cogs, item_cogs
FROM placed FULL JOIN summed USING (order_id)
WHERE (items_purchased = item_count AND price_usd = item_price AND cogs_usd = item_cogs) IS NOT TRUE
