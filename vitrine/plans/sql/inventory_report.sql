WITH /*clean_sales*/
SELECT (SELECT CAST(COALESCE(sum(stock_value), 0) AS DECIMAL(38,7)) FROM valued) AS total_stock_value,
       (SELECT CASE WHEN sum(stock_value) > 0
                    THEN sum(coverage_days * CAST(stock_value AS DOUBLE)) / CAST(sum(stock_value) AS DOUBLE) ELSE 0.0 END
        FROM coverage WHERE qty_90 > 0 AND on_hand * 90 < 999 * qty_90) AS weighted_coverage,
       (SELECT count(*) FILTER (WHERE on_hand = 0) FROM valued) AS items_out_of_stock,
       (SELECT CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE on_hand = 0) AS DOUBLE) * 100.0 / count(*) ELSE 0.0 END
        FROM valued) AS out_of_stock_pct,
       (SELECT CAST(COALESCE(sum(stock_value), 0) AS DECIMAL(38,7)) FROM health WHERE days_without_sale > 90) AS dead_stock_value
