WITH /*clean_sales*/
SELECT CAST(created_at AS DATE) AS sale_date, CAST(sum(total) AS DECIMAL(38,4)) AS revenue
FROM valid WHERE created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY GROUP BY 1
