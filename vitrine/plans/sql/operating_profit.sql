WITH /*clean_sales*/
SELECT CAST(COALESCE(sum(v.total - v.qty * COALESCE(p.cost, 0)), 0) AS DECIMAL(38,7)) AS operating_profit,
       CAST(COALESCE(sum(v.qty * COALESCE(p.cost, 0)), 0) AS DECIMAL(38,7)) AS total_cost
FROM valid v LEFT JOIN products p USING (sku)
