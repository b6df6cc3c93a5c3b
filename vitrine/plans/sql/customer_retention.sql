WITH /*clean_sales*/,
bought AS (
    SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS m, total,
           CAST(date_trunc('month', min(created_at) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM valid WHERE customer_id IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_later, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS customers, 100.0::DOUBLE * count(DISTINCT customer_id) / any_value(cohort_size) AS retention_pct,
       CAST(sum(total) AS DECIMAL(38,4)) AS revenue
FROM bought JOIN sizes USING (cohort_month) GROUP BY cohort_month, m
