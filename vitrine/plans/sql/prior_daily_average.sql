WITH /*clean_sales*/
SELECT CASE WHEN COALESCE(sum(total), 0) > 0 THEN CAST(sum(total) AS DOUBLE) / 30.0 ELSE 0.0 END AS prior_daily_avg
FROM valid WHERE created_at < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY
              AND created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 60 DAY
