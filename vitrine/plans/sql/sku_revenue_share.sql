WITH /*clean_sales*/
SELECT sku, revenue, CAST(revenue AS DOUBLE) / CAST(greatest(sum(revenue) OVER (), 1) AS DOUBLE) AS share
FROM (SELECT sku, CAST(sum(total) AS DECIMAL(38,4)) AS revenue FROM valid
      WHERE sku IS NOT NULL AND created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY GROUP BY sku)
