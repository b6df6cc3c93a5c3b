WITH /*clean_sales*/,
k AS (
    SELECT CAST(COALESCE(sum(total) FILTER (WHERE created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY), 0) AS DECIMAL(38,4)) AS cur,
           CAST(COALESCE(sum(total) FILTER (WHERE created_at < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY
                                             AND created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 60 DAY), 0) AS DECIMAL(38,4)) AS prev,
           count(*) FILTER (WHERE created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY) AS n_cur,
           count(*) FILTER (WHERE status IN ('em aberto', 'atrasado')) AS pending_count,
           CAST(COALESCE(sum(total) FILTER (WHERE status IN ('em aberto', 'atrasado')), 0) AS DECIMAL(38,4)) AS pending_value
    FROM valid
),
gp AS (
    SELECT CAST(COALESCE(sum(v.total - v.qty * COALESCE(p.cost, 0)), 0) AS DECIMAL(38,7)) AS gross_profit
    FROM valid v LEFT JOIN products p USING (sku)
    WHERE v.created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY
),
share AS (
    SELECT sku, revenue, greatest(sum(revenue) OVER (), 1) AS base
    FROM (SELECT sku, sum(total) AS revenue FROM valid
          WHERE sku IS NOT NULL AND created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY GROUP BY sku)
),
keys AS (
    SELECT count(*) AS key_sku_stockouts FROM share s JOIN coverage c USING (sku)
    WHERE s.revenue > 0.05 * s.base AND c.qty_90 > 0 AND c.on_hand * 90 < 5 * c.qty_90
),
lost AS (
    SELECT COALESCE(sum(daily_qty * CAST(cost AS DOUBLE) * 2.5 * greatest(7.0 - coverage_days, 0.0)), 0.0) AS lost_revenue
    FROM coverage WHERE qty_90 > 0 AND on_hand * 90 < 7 * qty_90 AND on_hand > 0 AND daily_qty > 0
),
dead AS (
    SELECT CAST(COALESCE(sum(COALESCE(v.stock_value, 0)), 0) AS DECIMAL(38,7)) AS dead_value
    FROM recency r LEFT JOIN valued v USING (sku) WHERE r.days_without_sale > 90
)
SELECT cur AS revenue_current, prev AS revenue_prev,
       CASE WHEN prev <> 0 THEN CAST(cur - prev AS DOUBLE) * 100.0 / CAST(prev AS DOUBLE) ELSE 0.0 END AS delta_pct,
       CAST(cur AS DOUBLE) / greatest(n_cur, 1) AS avg_ticket,
       gross_profit, pending_count, pending_value,
       CASE WHEN prev > 0 THEN CAST(prev AS DOUBLE) / 30.0 ELSE 0.0 END AS prior_daily_avg,
       key_sku_stockouts, lost_revenue, dead_value
FROM k, gp, keys, lost, dead
