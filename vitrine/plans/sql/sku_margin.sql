WITH /*clean_sales*/
SELECT v.sku, COALESCE(max(p.product_name), 'Unknown') AS product_name,
       CAST(sum(v.qty) AS DECIMAL(38,3)) AS qty_sold, CAST(sum(v.total) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(v.total - v.qty * COALESCE(p.cost, 0)) AS DECIMAL(38,7)) AS margin
FROM valid v LEFT JOIN products p USING (sku) GROUP BY v.sku
