WITH /*clean_sales*/
SELECT s.sku, s.share, c.on_hand, c.coverage_days
FROM (SELECT sku, revenue, CAST(revenue AS DOUBLE) / CAST(greatest(sum(revenue) OVER (), 1) AS DOUBLE) AS share,
             greatest(sum(revenue) OVER (), 1) AS base
      FROM (SELECT sku, sum(total) AS revenue FROM valid
            WHERE sku IS NOT NULL AND created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY GROUP BY sku)) s
JOIN coverage c USING (sku)
WHERE s.revenue > 0.05 * s.base AND c.qty_90 > 0 AND c.on_hand * 90 < 5 * c.qty_90
