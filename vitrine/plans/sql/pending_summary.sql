WITH /*clean_sales*/
SELECT count(*) AS pending_count, CAST(COALESCE(sum(total), 0) AS DECIMAL(38,4)) AS pending_value
FROM valid WHERE status IN ('em aberto', 'atrasado')
