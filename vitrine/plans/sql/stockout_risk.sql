WITH /*clean_sales*/
SELECT sku, product_name, on_hand, cost, daily_qty, coverage_days FROM coverage
WHERE qty_90 > 0 AND on_hand * 90 < 7 * qty_90 AND on_hand > 0 AND daily_qty > 0
