WITH /*clean_sales*/
SELECT sku, product_name, on_hand, cost, stock_value, daily_qty, coverage_days, reorder_status, days_without_sale, abc
FROM health
