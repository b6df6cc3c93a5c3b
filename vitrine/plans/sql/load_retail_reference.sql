WITH /*clean_sales*/
SELECT 'product_catalog' AS table_name, sku,
       CASE WHEN sku IS NULL THEN 'null_sku' ELSE 'repeated_sku' END AS problem, count(*) AS rows
FROM product_catalog GROUP BY sku HAVING sku IS NULL OR count(*) > 1
UNION ALL
SELECT 'stock_levels', sku, CASE WHEN sku IS NULL THEN 'null_sku' ELSE 'repeated_sku' END, count(*)
FROM stock_levels GROUP BY sku HAVING sku IS NULL OR count(*) > 1
