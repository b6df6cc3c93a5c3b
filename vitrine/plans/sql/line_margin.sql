WITH /*clean_sales*/
SELECT v.order_id, v.created_at, v.sku, v.channel, v.customer_id, v.qty, v.total,
       COALESCE(p.cost, 0::DECIMAL(18,4)) AS unit_cost,
       CAST(v.qty * COALESCE(p.cost, 0::DECIMAL(18,4)) AS DECIMAL(38,7)) AS cost_total,
       CAST(v.total - v.qty * COALESCE(p.cost, 0::DECIMAL(18,4)) AS DECIMAL(38,7)) AS margin
FROM valid v LEFT JOIN products p USING (sku)
