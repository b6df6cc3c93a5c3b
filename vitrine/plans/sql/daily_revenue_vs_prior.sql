WITH /*clean_sales*/
SELECT sale_date, CAST(COALESCE(sum(total) FILTER (WHERE cur), 0) AS DECIMAL(38,4)) AS revenue_current,
       CAST(COALESCE(sum(total) FILTER (WHERE NOT cur), 0) AS DECIMAL(38,4)) AS revenue_prev
FROM (SELECT total, created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY AS cur,
             CASE WHEN created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY THEN CAST(created_at AS DATE)
                  ELSE CAST(created_at + INTERVAL 90 DAY AS DATE) END AS sale_date
      FROM valid WHERE created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY)
GROUP BY sale_date HAVING count(*) FILTER (WHERE cur) > 0
