WITH /*clean_sales*/
SELECT sku, product_name, last_sale, days_without_sale FROM recency
