WITH /*clean_sales*/
SELECT sku, channel AS main_channel, revenue AS channel_revenue
FROM (SELECT sku, channel, revenue, row_number() OVER (PARTITION BY sku ORDER BY revenue DESC, channel ASC) AS rn
      FROM (SELECT sku, channel, CAST(sum(total) AS DECIMAL(38,4)) AS revenue FROM valid
            WHERE sku IS NOT NULL AND channel IS NOT NULL GROUP BY sku, channel))
WHERE rn = 1
