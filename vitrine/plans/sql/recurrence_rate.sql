WITH /*clean_sales*/
SELECT CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE NOT is_new) AS DOUBLE) * 100.0 / count(*) ELSE 0.0 END AS recurrence_rate
FROM (SELECT v.customer_id IS NOT NULL AND v.created_at = f.first_at AS is_new
      FROM valid v LEFT JOIN (SELECT customer_id, min(created_at) AS first_at FROM valid WHERE customer_id IS NOT NULL GROUP BY 1) f
      USING (customer_id))
