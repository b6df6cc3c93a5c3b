WITH /*clean_sales*/
SELECT k.abc, CAST(COALESCE(sum(h.stock_value), 0) AS DECIMAL(38,7)) AS value
FROM (VALUES ('A'), ('B'), ('C')) k(abc) LEFT JOIN health h USING (abc) GROUP BY k.abc
