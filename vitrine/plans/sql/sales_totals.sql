WITH /*clean_sales*/
SELECT CAST(COALESCE(sum(total), 0) AS DECIMAL(38,4)) AS total_revenue, count(*) AS total_orders FROM valid
