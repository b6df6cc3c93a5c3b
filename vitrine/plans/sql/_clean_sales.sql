clean AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_at,
           COALESCE(CASE WHEN regexp_full_match(trim(total), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?')
                         THEN TRY_CAST(trim(total) AS DECIMAL(18,4)) END, 0::DECIMAL(18,4)) AS total,
           lower(status) AS status, channel, sku,
           COALESCE(CASE WHEN regexp_full_match(trim(qty), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?')
                         THEN TRY_CAST(trim(qty) AS DECIMAL(14,3)) END, 0::DECIMAL(14,3)) AS qty,
           customer_id
    FROM order_lines
),
parsed AS (SELECT * FROM clean WHERE created_at IS NOT NULL),
valid AS (SELECT * FROM parsed WHERE status IS DISTINCT FROM 'cancelado'),
products AS (SELECT sku, product_name, cost FROM product_catalog),
valued AS (
    SELECT sku, product_name, COALESCE(on_hand, 0::DECIMAL(14,3)) AS on_hand,
           COALESCE(cost, 0::DECIMAL(18,4)) AS cost,
           CAST(COALESCE(on_hand, 0::DECIMAL(14,3)) * COALESCE(cost, 0::DECIMAL(18,4)) AS DECIMAL(33,7)) AS stock_value
    FROM stock_levels
),
velocity AS (
    SELECT sku, CAST(sum(qty) AS DECIMAL(38,3)) AS qty_90
    FROM valid WHERE sku IS NOT NULL AND created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY
    GROUP BY sku
),
coverage AS (
    SELECT v.sku, v.product_name, v.on_hand, v.cost, v.stock_value,
           COALESCE(s.qty_90, 0) AS qty_90,
           CAST(COALESCE(s.qty_90, 0) AS DOUBLE) / 90.0 AS daily_qty,
           CASE WHEN COALESCE(s.qty_90, 0) > 0
                THEN CAST(v.on_hand AS DOUBLE) * 90.0 / CAST(s.qty_90 AS DOUBLE) ELSE 999.0 END AS coverage_days
    FROM valued v LEFT JOIN velocity s USING (sku)
),
sku_rev AS (
    SELECT sku, CAST(sum(total) AS DECIMAL(38,4)) AS revenue FROM valid WHERE sku IS NOT NULL GROUP BY sku
),
abc AS (
    SELECT sku, revenue, cum, tot,
           CAST(cum AS DOUBLE) / CAST(greatest(tot, 1) AS DOUBLE) AS cum_share,
           CASE WHEN cum <= 0.8 * greatest(tot, 1) THEN 'A'
                WHEN cum <= 0.95 * greatest(tot, 1) THEN 'B' ELSE 'C' END AS abc
    FROM (SELECT sku, revenue,
                 sum(revenue) OVER (ORDER BY revenue DESC, sku ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                 sum(revenue) OVER () AS tot
          FROM sku_rev)
),
recency AS (
    SELECT p.sku, p.product_name, l.last_sale,
           CAST(COALESCE(floor(date_diff('microsecond', l.last_sale, TIMESTAMP '2026-07-01 00:00:00') / 86400000000.0), 0) AS INTEGER) AS days_without_sale
    FROM products p LEFT JOIN (SELECT sku, max(created_at) AS last_sale FROM valid WHERE sku IS NOT NULL GROUP BY sku) l USING (sku)
),
health AS (
    SELECT c.sku, COALESCE(r.product_name, c.sku) AS product_name, c.on_hand, c.cost, c.stock_value,
           c.daily_qty, c.coverage_days,
           CASE WHEN c.qty_90 > 0 AND c.on_hand * 90 < 15 * c.qty_90 THEN 'buy' ELSE 'ok' END AS reorder_status,
           COALESCE(r.days_without_sale, 0) AS days_without_sale,
           COALESCE(a.abc, 'C') AS abc
    FROM coverage c LEFT JOIN recency r USING (sku) LEFT JOIN abc a USING (sku)
)
