WITH /*clean_sales*/
SELECT c.sku, COALESCE(c.product_name, p.product_name, c.sku) AS produto, c.on_hand AS estoque_atual,
       c.daily_qty AS giro_diario, c.coverage_days AS dias_de_cobertura,
       CASE WHEN c.qty_90 > 0 AND c.on_hand * 90 < 15 * c.qty_90 THEN 'COMPRAR 🚨' ELSE 'OK' END AS status
FROM coverage c LEFT JOIN products p USING (sku)
