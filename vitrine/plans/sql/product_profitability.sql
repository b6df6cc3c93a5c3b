WITH /*clean_sales*/
SELECT m.sku, m.product_name, m.qty_sold, m.revenue, m.margin,
       CASE WHEN m.revenue <> 0 THEN CAST(m.margin AS DOUBLE) * 100.0 / CAST(m.revenue AS DOUBLE) ELSE 0.0 END AS margin_pct,
       COALESCE(mc.main_channel, 'N/A') AS main_channel,
       CASE WHEN m.sku IS NULL OR m.qty_sold = 0 THEN 0.0 ELSE CAST(m.revenue AS DOUBLE) / CAST(m.qty_sold AS DOUBLE) END AS avg_price,
       CASE WHEN m.sku IS NULL THEN 0::DECIMAL(18,4) ELSE COALESCE(p.cost, 0::DECIMAL(18,4)) END AS unit_cost
FROM (SELECT v.sku, COALESCE(max(p.product_name), 'Unknown') AS product_name,
             CAST(sum(v.qty) AS DECIMAL(38,3)) AS qty_sold, CAST(sum(v.total) AS DECIMAL(38,4)) AS revenue,
             CAST(sum(v.total - v.qty * COALESCE(p.cost, 0)) AS DECIMAL(38,7)) AS margin
      FROM valid v LEFT JOIN products p USING (sku) GROUP BY v.sku) m
LEFT JOIN (SELECT sku, channel AS main_channel
           FROM (SELECT sku, channel, row_number() OVER (PARTITION BY sku ORDER BY revenue DESC, channel) AS rn
                 FROM (SELECT sku, channel, sum(total) AS revenue FROM valid
                       WHERE sku IS NOT NULL AND channel IS NOT NULL GROUP BY sku, channel)) WHERE rn = 1) mc USING (sku)
LEFT JOIN products p USING (sku)
