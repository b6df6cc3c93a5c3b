WITH /*clean_sales*/
SELECT sku, product_name, on_hand, cost, stock_value, days_without_sale, abc FROM health WHERE days_without_sale > 90
