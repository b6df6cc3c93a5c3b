WITH /*clean_sales*/
SELECT CAST(created_at AS DATE) AS sale_date, channel, CAST(sum(total) AS DECIMAL(38,4)) AS revenue
FROM valid WHERE channel IS NOT NULL GROUP BY 1, 2
