WITH /*clean_sales*/
SELECT cur AS revenue_current, prev AS revenue_prev,
       CASE WHEN prev <> 0 THEN CAST(cur - prev AS DOUBLE) * 100.0 / CAST(prev AS DOUBLE) ELSE 0.0 END AS delta_pct
FROM (SELECT CAST(COALESCE(sum(total) FILTER (WHERE created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY), 0) AS DECIMAL(38,4)) AS cur,
             CAST(COALESCE(sum(total) FILTER (WHERE created_at < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY
                                               AND created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 60 DAY), 0) AS DECIMAL(38,4)) AS prev
      FROM valid)
