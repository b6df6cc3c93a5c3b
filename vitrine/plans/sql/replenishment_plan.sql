WITH /*clean_sales*/
SELECT sku, product_name, on_hand, cost, stock_value, daily_qty, coverage_days,
       CASE WHEN qty_90 > 0 AND on_hand * 90 < 15 * qty_90 THEN 'buy' ELSE 'ok' END AS reorder_status
FROM coverage
