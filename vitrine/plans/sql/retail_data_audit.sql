WITH /*clean_sales*/,
texts AS (
    SELECT clean.created_at, clean.total,
           NOT COALESCE(regexp_full_match(trim(o.total), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') AND TRY_CAST(trim(o.total) AS DECIMAL(18,4)) IS NOT NULL, false) AS bad_total,
           NOT COALESCE(regexp_full_match(trim(o.qty), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') AND TRY_CAST(trim(o.qty) AS DECIMAL(14,3)) IS NOT NULL, false) AS bad_qty
    FROM order_lines o POSITIONAL JOIN clean
),
copies AS (
    SELECT count(*) - 1 AS n,
           COALESCE(CASE WHEN regexp_full_match(trim(total), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') THEN TRY_CAST(trim(total) AS DECIMAL(18,4)) END, 0) AS total
    FROM order_lines GROUP BY order_id, created_at, order_lines.total, status, channel, sku, qty, customer_id, product_name, synced_at
),
costs AS (SELECT sku, bool_or(cost IS NULL) AS no_cost FROM products GROUP BY sku),
known AS (SELECT v.*, c.no_cost FROM valid v LEFT JOIN costs c USING (sku)),
found AS (
    SELECT 'bad_time' AS "check", count(*) AS "rows", COALESCE(sum(total), 0) AS revenue FROM texts WHERE created_at IS NULL
    UNION ALL SELECT 'bad_total', count(*), COALESCE(sum(total), 0) FROM texts WHERE bad_total
    UNION ALL SELECT 'bad_qty', count(*), COALESCE(sum(total), 0) FROM texts WHERE bad_qty
    UNION ALL SELECT 'repeated_line', COALESCE(sum(n), 0), COALESCE(sum(n * total), 0) FROM copies
    UNION ALL SELECT 'null_sku', count(*), COALESCE(sum(total), 0) FROM valid WHERE sku IS NULL
    UNION ALL SELECT 'null_channel', count(*), COALESCE(sum(total), 0) FROM valid WHERE channel IS NULL
    UNION ALL SELECT 'null_customer', count(*), COALESCE(sum(total), 0) FROM valid WHERE customer_id IS NULL
    UNION ALL SELECT 'unknown_sku', count(*), COALESCE(sum(total), 0) FROM known WHERE sku IS NOT NULL AND no_cost IS NULL
    UNION ALL SELECT 'null_cost', count(*), COALESCE(sum(total), 0) FROM known WHERE no_cost
    UNION ALL SELECT 'negative_stock', count(*), NULL FROM stock_levels WHERE on_hand < 0
    UNION ALL SELECT 'stock_without_product', count(*), NULL FROM stock_levels s WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = s.sku)
    UNION ALL SELECT 'product_without_stock', count(*), NULL FROM products p WHERE NOT EXISTS (SELECT 1 FROM stock_levels s WHERE p.sku = s.sku)
)
SELECT "check", CAST("rows" AS BIGINT) AS "rows", CAST(revenue AS DECIMAL(38,4)) AS revenue FROM found
