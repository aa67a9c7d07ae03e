-- Common table expressions: the fact tables with repeated rows once.
sessions AS (SELECT DISTINCT * FROM website_sessions),
pageviews AS (SELECT DISTINCT * FROM website_pageviews),
placed AS (SELECT DISTINCT * FROM shop_orders),
items AS (SELECT DISTINCT * FROM order_items),
refunds AS (SELECT DISTINCT * FROM order_item_refunds)
