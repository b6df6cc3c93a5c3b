WITH /*clean_sales*/
SELECT v.order_id, v.created_at, v.total, v.channel, v.sku, v.customer_id,
       CASE WHEN v.customer_id IS NOT NULL AND v.created_at = f.first_at THEN 'new' ELSE 'returning' END AS customer_type
FROM valid v LEFT JOIN (SELECT customer_id, min(created_at) AS first_at FROM valid WHERE customer_id IS NOT NULL GROUP BY 1) f
USING (customer_id)
