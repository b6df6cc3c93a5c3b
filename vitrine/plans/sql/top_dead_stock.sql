WITH /*clean_sales*/
SELECT sku, product_name, days_without_sale, cost, stock_value FROM health WHERE days_without_sale > 90
ORDER BY stock_value DESC, sku LIMIT 15
