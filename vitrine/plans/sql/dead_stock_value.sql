WITH /*clean_sales*/
SELECT CAST(COALESCE(sum(stock_value), 0) AS DECIMAL(38,7)) AS dead_stock_value FROM health WHERE days_without_sale > 90
