WITH /*clean_sales*/
SELECT s.sku, CASE WHEN s.q <> 0 THEN CAST(s.r AS DOUBLE) / CAST(s.q AS DOUBLE) ELSE 0.0 END AS avg_price,
       COALESCE(p.cost, 0::DECIMAL(18,4)) AS unit_cost
FROM (SELECT sku, sum(total) AS r, sum(qty) AS q FROM valid WHERE sku IS NOT NULL GROUP BY sku) s LEFT JOIN products p USING (sku)
