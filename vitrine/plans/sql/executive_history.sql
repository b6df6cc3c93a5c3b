WITH /*clean_sales*/,
days AS (
    SELECT CAST(unnest(generate_series((SELECT CAST(CAST(min(created_at) AS DATE) + 1 AS TIMESTAMP) FROM valid),
                                       TIMESTAMP '2026-07-01 00:00:00', INTERVAL 1 DAY)) AS TIMESTAMP) AS d
),
sums AS (
    SELECT d, COALESCE(sum(total) FILTER (created_at >= d - INTERVAL 30 DAY), 0) AS cur,
           COALESCE(sum(total) FILTER (created_at < d - INTERVAL 30 DAY), 0) AS prev,
           count(*) FILTER (created_at >= d - INTERVAL 30 DAY) AS n
    FROM days LEFT JOIN valid ON created_at >= d - INTERVAL 60 DAY AND created_at < d GROUP BY d
),
profits AS (
    SELECT d, sum(v.total - v.qty * COALESCE(p.cost, 0)) AS profit
    FROM days JOIN valid v ON created_at >= d - INTERVAL 30 DAY AND created_at < d LEFT JOIN products p ON p.sku = v.sku GROUP BY d
)
SELECT CAST(d AS DATE) AS as_of_date, CAST(cur AS DECIMAL(38,4)) AS revenue_current, CAST(prev AS DECIMAL(38,4)) AS revenue_prev,
       CASE WHEN prev <> 0 THEN 100.0 * CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) ELSE 0 END AS delta_pct,
       CAST(cur AS DOUBLE) / greatest(n, 1) AS avg_ticket, CAST(COALESCE(profit, 0) AS DECIMAL(38,7)) AS gross_profit
FROM sums LEFT JOIN profits USING (d)
