WITH /*clean_sales*/
SELECT channel, revenue, CAST(revenue AS DOUBLE) * 100.0 / CAST(greatest(sum(revenue) OVER (), 1) AS DOUBLE) AS pct
FROM (SELECT channel, CAST(sum(total) AS DECIMAL(38,4)) AS revenue FROM valid WHERE channel IS NOT NULL GROUP BY channel)
