WITH /*clean_sales*/
SELECT order_id, created_at, total, status, channel, sku, qty, customer_id FROM parsed
