WITH /*clean_sales*/
SELECT sku, coverage_days, daily_qty * CAST(cost AS DOUBLE) * 2.5 AS daily_revenue,
       daily_qty * CAST(cost AS DOUBLE) * 2.5 * greatest(7.0 - coverage_days, 0.0) AS lost_revenue
FROM coverage WHERE qty_90 > 0 AND on_hand * 90 < 7 * qty_90 AND on_hand > 0 AND daily_qty > 0
