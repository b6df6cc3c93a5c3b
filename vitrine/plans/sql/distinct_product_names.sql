WITH /*clean_sales*/
SELECT DISTINCT sku, product_name FROM product_catalog
