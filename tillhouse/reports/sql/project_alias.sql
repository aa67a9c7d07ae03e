SELECT *, price_usd - cogs_usd AS margin_usd, 'USD' AS currency FROM order_items
