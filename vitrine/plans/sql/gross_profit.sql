WITH /*clean_sales*/
SELECT CAST(COALESCE(sum(v.total - v.qty * COALESCE(p.cost, 0)), 0) AS DECIMAL(38,7)) AS gross_profit
FROM valid v LEFT JOIN products p USING (sku) WHERE v.created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY
