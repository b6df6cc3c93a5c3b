WITH /*clean_sales*/
SELECT sku, CAST(sum(total) AS DECIMAL(38,4)) AS revenue_all, CAST(sum(qty) AS DECIMAL(38,3)) AS qty_all,
       max(created_at) AS last_sale,
       CAST(COALESCE(sum(total) FILTER (WHERE created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY), 0) AS DECIMAL(38,4)) AS revenue_30,
       CAST(COALESCE(sum(qty) FILTER (WHERE created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY), 0) AS DECIMAL(38,3)) AS qty_90,
       count(*) AS lines
FROM valid WHERE sku IS NOT NULL GROUP BY sku
