WITH /*clean_sales*/
SELECT sku, product_name, on_hand, cost, stock_value, qty_90, daily_qty, coverage_days FROM coverage
