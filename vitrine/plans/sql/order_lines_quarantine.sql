WITH /*clean_sales*/
SELECT order_id, created_at, total, status, channel, sku, qty, customer_id, product_name, synced_at
FROM order_lines
WHERE NOT COALESCE(regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                   AND TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
