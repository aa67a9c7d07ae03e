WITH
-- include delivered_rows
SELECT typed.* FROM delivered_orders WHERE is_readable
