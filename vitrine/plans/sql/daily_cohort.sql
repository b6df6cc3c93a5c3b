WITH /*clean_sales*/
SELECT CAST(created_at AS DATE) AS sale_date, customer_type, CAST(sum(total) AS DECIMAL(38,4)) AS revenue
FROM (SELECT v.created_at, v.total,
             CASE WHEN v.customer_id IS NOT NULL AND v.created_at = f.first_at THEN 'new' ELSE 'returning' END AS customer_type
      FROM valid v LEFT JOIN (SELECT customer_id, min(created_at) AS first_at FROM valid WHERE customer_id IS NOT NULL GROUP BY 1) f
      USING (customer_id))
GROUP BY 1, 2
