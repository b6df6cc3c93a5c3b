WITH /*clean_sales*/
SELECT COALESCE(max(channel), 'N/A') AS best_channel, COALESCE(max(pct), 0.0) AS best_channel_pct
FROM (SELECT channel, CAST(revenue AS DOUBLE) * 100.0 / CAST(greatest(sum(revenue) OVER (), 1) AS DOUBLE) AS pct,
             row_number() OVER (ORDER BY revenue DESC, channel ASC) AS rn
      FROM (SELECT channel, sum(total) AS revenue FROM valid WHERE channel IS NOT NULL GROUP BY channel))
WHERE rn = 1 OR rn IS NULL
