WITH /*clean_sales*/
SELECT c.sku, COALESCE(p.product_name, c.sku) AS product_name, c.on_hand, c.coverage_days
FROM coverage c LEFT JOIN products p USING (sku)
WHERE c.qty_90 > 0 AND c.on_hand * 90 < 7 * c.qty_90 AND c.on_hand > 0 AND c.daily_qty > 0
ORDER BY c.coverage_days, c.sku LIMIT 10
