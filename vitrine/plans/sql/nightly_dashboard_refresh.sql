-- Row count of every output of the nightly refresh.
SELECT 'executive_report' AS output, count(*) AS rows FROM (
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
)
UNION ALL
SELECT 'pending_orders' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT order_id, total, status, created_at FROM valid WHERE status IN ('em aberto', 'atrasado')
ORDER BY total DESC, order_id ASC NULLS LAST
)
UNION ALL
SELECT 'daily_revenue_vs_prior' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT sale_date, CAST(COALESCE(sum(total) FILTER (WHERE cur), 0) AS DECIMAL(38,4)) AS revenue_current,
       CAST(COALESCE(sum(total) FILTER (WHERE NOT cur), 0) AS DECIMAL(38,4)) AS revenue_prev
FROM (SELECT total, created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY AS cur,
             CASE WHEN created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY THEN CAST(created_at AS DATE)
                  ELSE CAST(created_at + INTERVAL 90 DAY AS DATE) END AS sale_date
      FROM valid WHERE created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY)
GROUP BY sale_date HAVING count(*) FILTER (WHERE cur) > 0
)
UNION ALL
SELECT 'daily_revenue' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT CAST(created_at AS DATE) AS sale_date, CAST(sum(total) AS DECIMAL(38,4)) AS revenue
FROM valid WHERE created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY GROUP BY 1
)
UNION ALL
SELECT 'urgent_stockouts' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT c.sku, COALESCE(p.product_name, c.sku) AS product_name, c.on_hand, c.coverage_days
FROM coverage c LEFT JOIN products p USING (sku)
WHERE c.qty_90 > 0 AND c.on_hand * 90 < 7 * c.qty_90 AND c.on_hand > 0 AND c.daily_qty > 0
ORDER BY c.coverage_days, c.sku LIMIT 10
)
UNION ALL
SELECT 'top_catalog_dead_stock' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT r.sku, COALESCE(r.product_name, r.sku) AS product_name, r.days_without_sale,
       CAST(COALESCE(v.stock_value, 0) AS DECIMAL(33,7)) AS stock_value
FROM recency r LEFT JOIN valued v USING (sku) WHERE r.days_without_sale > 90
ORDER BY stock_value DESC, r.sku LIMIT 5
)
UNION ALL
SELECT 'inventory_report' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT (SELECT CAST(COALESCE(sum(stock_value), 0) AS DECIMAL(38,7)) FROM valued) AS total_stock_value,
       (SELECT CASE WHEN sum(stock_value) > 0
                    THEN sum(coverage_days * CAST(stock_value AS DOUBLE)) / CAST(sum(stock_value) AS DOUBLE) ELSE 0.0 END
        FROM coverage WHERE qty_90 > 0 AND on_hand * 90 < 999 * qty_90) AS weighted_coverage,
       (SELECT count(*) FILTER (WHERE on_hand = 0) FROM valued) AS items_out_of_stock,
       (SELECT CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE on_hand = 0) AS DOUBLE) * 100.0 / count(*) ELSE 0.0 END
        FROM valued) AS out_of_stock_pct,
       (SELECT CAST(COALESCE(sum(stock_value), 0) AS DECIMAL(38,7)) FROM health WHERE days_without_sale > 90) AS dead_stock_value
)
UNION ALL
SELECT 'replenishment_plan' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT sku, product_name, on_hand, cost, stock_value, daily_qty, coverage_days,
       CASE WHEN qty_90 > 0 AND on_hand * 90 < 15 * qty_90 THEN 'buy' ELSE 'ok' END AS reorder_status
FROM coverage
)
UNION ALL
SELECT 'inventory_health' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT sku, product_name, on_hand, cost, stock_value, daily_qty, coverage_days, reorder_status, days_without_sale, abc
FROM health
)
UNION ALL
SELECT 'stockout_watchlist' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT c.sku, COALESCE(c.product_name, p.product_name, c.sku) AS product_name, c.on_hand, c.daily_qty,
       c.coverage_days, least(greatest(c.coverage_days, 0.0), 30.0) / 30.0 AS coverage_norm
FROM coverage c LEFT JOIN products p USING (sku)
WHERE c.qty_90 > 0 AND c.on_hand * 90 < 30 * c.qty_90 AND c.on_hand > 0 AND c.daily_qty > 0
ORDER BY c.coverage_days, c.sku LIMIT 15
)
UNION ALL
SELECT 'top_dead_stock' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT sku, product_name, days_without_sale, cost, stock_value FROM health WHERE days_without_sale > 90
ORDER BY stock_value DESC, sku LIMIT 15
)
UNION ALL
SELECT 'abc_stock_value' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT k.abc, CAST(COALESCE(sum(h.stock_value), 0) AS DECIMAL(38,7)) AS value
FROM (VALUES ('A'), ('B'), ('C')) k(abc) LEFT JOIN health h USING (abc) GROUP BY k.abc
)
UNION ALL
SELECT 'sales_report' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/,
ch AS (
    SELECT channel, revenue, CAST(revenue AS DOUBLE) * 100.0 / CAST(greatest(sum(revenue) OVER (), 1) AS DOUBLE) AS pct,
           row_number() OVER (ORDER BY revenue DESC, channel ASC) AS rn
    FROM (SELECT channel, sum(total) AS revenue FROM valid WHERE channel IS NOT NULL GROUP BY channel)
),
firsts AS (SELECT customer_id, min(created_at) AS first_at FROM valid WHERE customer_id IS NOT NULL GROUP BY 1),
labelled AS (
    SELECT v.customer_id IS NOT NULL AND v.created_at = f.first_at AS is_new FROM valid v LEFT JOIN firsts f USING (customer_id)
)
SELECT (SELECT CAST(COALESCE(sum(total), 0) AS DECIMAL(38,4)) FROM valid) AS total_revenue,
       (SELECT count(*) FROM valid) AS total_orders,
       COALESCE((SELECT channel FROM ch WHERE rn = 1), 'N/A') AS best_channel,
       COALESCE((SELECT pct FROM ch WHERE rn = 1), 0.0) AS best_channel_pct,
       (SELECT CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE NOT is_new) AS DOUBLE) * 100.0 / count(*) ELSE 0.0 END
        FROM labelled) AS recurrence_rate,
       (SELECT CAST(COALESCE(sum(v.total - v.qty * COALESCE(p.cost, 0)), 0) AS DECIMAL(38,7))
        FROM valid v LEFT JOIN products p USING (sku)) AS operating_profit
)
UNION ALL
SELECT 'channel_share' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT channel, revenue, CAST(revenue AS DOUBLE) * 100.0 / CAST(greatest(sum(revenue) OVER (), 1) AS DOUBLE) AS pct
FROM (SELECT channel, CAST(sum(total) AS DECIMAL(38,4)) AS revenue FROM valid WHERE channel IS NOT NULL GROUP BY channel)
)
UNION ALL
SELECT 'daily_cohort' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT CAST(created_at AS DATE) AS sale_date, customer_type, CAST(sum(total) AS DECIMAL(38,4)) AS revenue
FROM (SELECT v.created_at, v.total,
             CASE WHEN v.customer_id IS NOT NULL AND v.created_at = f.first_at THEN 'new' ELSE 'returning' END AS customer_type
      FROM valid v LEFT JOIN (SELECT customer_id, min(created_at) AS first_at FROM valid WHERE customer_id IS NOT NULL GROUP BY 1) f
      USING (customer_id))
GROUP BY 1, 2
)
UNION ALL
SELECT 'channel_evolution' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT CAST(created_at AS DATE) AS sale_date, channel, CAST(sum(total) AS DECIMAL(38,4)) AS revenue
FROM valid WHERE channel IS NOT NULL GROUP BY 1, 2
)
UNION ALL
SELECT 'top_margin_products' AS output, count(*) AS rows FROM (
WITH /*clean_sales*/
SELECT *, least(greatest(margin_pct, 0.0), 100.0) / 100.0 AS margin_pct_norm FROM (
SELECT m.sku, m.product_name, m.qty_sold, m.revenue, m.margin,
       CASE WHEN m.revenue <> 0 THEN CAST(m.margin AS DOUBLE) * 100.0 / CAST(m.revenue AS DOUBLE) ELSE 0.0 END AS margin_pct,
       COALESCE(mc.main_channel, 'N/A') AS main_channel,
       CASE WHEN m.sku IS NULL OR m.qty_sold = 0 THEN 0.0 ELSE CAST(m.revenue AS DOUBLE) / CAST(m.qty_sold AS DOUBLE) END AS avg_price,
       CASE WHEN m.sku IS NULL THEN 0::DECIMAL(18,4) ELSE COALESCE(p.cost, 0::DECIMAL(18,4)) END AS unit_cost
FROM (SELECT v.sku, COALESCE(max(p.product_name), 'Unknown') AS product_name,
             CAST(sum(v.qty) AS DECIMAL(38,3)) AS qty_sold, CAST(sum(v.total) AS DECIMAL(38,4)) AS revenue,
             CAST(sum(v.total - v.qty * COALESCE(p.cost, 0)) AS DECIMAL(38,7)) AS margin
      FROM valid v LEFT JOIN products p USING (sku) GROUP BY v.sku) m
LEFT JOIN (SELECT sku, channel AS main_channel
           FROM (SELECT sku, channel, row_number() OVER (PARTITION BY sku ORDER BY revenue DESC, channel) AS rn
                 FROM (SELECT sku, channel, sum(total) AS revenue FROM valid
                       WHERE sku IS NOT NULL AND channel IS NOT NULL GROUP BY sku, channel)) WHERE rn = 1) mc USING (sku)
LEFT JOIN products p USING (sku))
ORDER BY margin DESC, sku ASC NULLS LAST LIMIT 15
)
