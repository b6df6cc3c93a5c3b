WITH /*clean_sales*/
SELECT order_id, created_at, total, status, channel, sku, qty, customer_id,
       CASE WHEN created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY THEN 'current' ELSE 'prior' END AS period
FROM valid WHERE created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 60 DAY
