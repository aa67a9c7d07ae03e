SELECT unnest(['conversion', 'conversion_rekeyed']) AS report,
       utm_source AS label, sessions AS base,
       orders::DECIMAL(20, 2) AS measure, conv_rate AS result
FROM (
-- include conversion_by_source
)
UNION ALL
SELECT 'pageviews', device_type, total_sessions, total_pageviews::DECIMAL(20, 2), avg_pv
FROM (
-- include pageviews_by_device
)
UNION ALL
SELECT 'revenue', product_name, items_sold, revenue, refunds
FROM (
-- include product_revenue_refunds
)
