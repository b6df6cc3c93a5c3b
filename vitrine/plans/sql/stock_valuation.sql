WITH /*clean_sales*/
SELECT sku, product_name, on_hand, cost, stock_value FROM valued
