WITH /*clean_sales*/,
ch AS (
    SELECT channel, revenue, CAST(revenue AS DOUBLE) * 100.0 / CAST(greatest(sum(revenue) OVER (), 1) AS DOUBLE) AS pct,
           row_number() OVER (ORDER BY revenue DESC, channel ASC) AS rn
    FROM (SELECT channel, sum(total) AS revenue FROM valid WHERE channel IS NOT NULL GROUP BY channel)
),
firsts AS (SELECT customer_id, min(created_at) AS first_at FROM valid WHERE customer_id IS NOT NULL GROUP BY 1),
labelled AS (
    SELECT v.customer_id IS NOT NULL AND v.created_at = f.first_at AS is_new FROM valid v LEFT JOIN firsts f USING (customer_id)
)
SELECT (SELECT CAST(COALESCE(sum(total), 0) AS DECIMAL(38,4)) FROM valid) AS total_revenue,
       (SELECT count(*) FROM valid) AS total_orders,
       COALESCE((SELECT channel FROM ch WHERE rn = 1), 'N/A') AS best_channel,
       COALESCE((SELECT pct FROM ch WHERE rn = 1), 0.0) AS best_channel_pct,
       (SELECT CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE NOT is_new) AS DOUBLE) * 100.0 / count(*) ELSE 0.0 END
        FROM labelled) AS recurrence_rate,
       (SELECT CAST(COALESCE(sum(v.total - v.qty * COALESCE(p.cost, 0)), 0) AS DECIMAL(38,7))
        FROM valid v LEFT JOIN products p USING (sku)) AS operating_profit
