WITH /*clean_sales*/
SELECT c.sku, COALESCE(c.product_name, p.product_name, c.sku) AS product_name, c.on_hand, c.daily_qty,
       c.coverage_days, least(greatest(c.coverage_days, 0.0), 30.0) / 30.0 AS coverage_norm
FROM coverage c LEFT JOIN products p USING (sku)
WHERE c.qty_90 > 0 AND c.on_hand * 90 < 30 * c.qty_90 AND c.on_hand > 0 AND c.daily_qty > 0
ORDER BY c.coverage_days, c.sku LIMIT 15
