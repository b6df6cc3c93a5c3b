WITH /*clean_sales*/
SELECT CAST(COALESCE(sum(total), 0) AS DOUBLE) / greatest(count(*), 1) AS avg_ticket
FROM valid WHERE created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY
