WITH /*clean_sales*/
SELECT sku, revenue FROM sku_rev
