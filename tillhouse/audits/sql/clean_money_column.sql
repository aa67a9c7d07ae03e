WITH
-- include delivered_rows
SELECT record_id, field, value::DECIMAL(10, 2) AS price_usd, fault IS NOT DISTINCT FROM 2 AS failed
FROM cells WHERE target_table = 'order_items' AND column_name = 'price_usd'
