WITH /*clean_sales*/,
catalogue AS (
    SELECT lower(trim(sku, ' ')) AS plain, min(sku) AS suggested_sku, max(cost) AS cost
    FROM products WHERE sku IS NOT NULL GROUP BY plain HAVING count(DISTINCT sku) = 1
)
SELECT v.sku, count(*) AS lines, CAST(sum(total) AS DECIMAL(38,4)) AS revenue, max(created_at) AS last_sale,
       any_value(c.suggested_sku) AS suggested_sku, CAST(sum(qty * COALESCE(c.cost, 0)) AS DECIMAL(38,7)) AS missing_cost
FROM valid v LEFT JOIN catalogue c ON c.plain = lower(trim(v.sku, ' '))
WHERE v.sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = v.sku)
GROUP BY v.sku
