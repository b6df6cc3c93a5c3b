WITH /*clean_sales*/
SELECT r.sku, COALESCE(r.product_name, r.sku) AS product_name, r.days_without_sale,
       CAST(COALESCE(v.stock_value, 0) AS DECIMAL(33,7)) AS stock_value
FROM recency r LEFT JOIN valued v USING (sku) WHERE r.days_without_sale > 90
