WITH /*clean_sales*/
SELECT product_name AS produto, days_without_sale AS dias_parado, cost AS custo_unit, stock_value AS total_travado
FROM health WHERE days_without_sale > 90
ORDER BY stock_value DESC, sku LIMIT 15
