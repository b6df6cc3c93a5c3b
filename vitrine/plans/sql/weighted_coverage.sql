WITH /*clean_sales*/
SELECT CASE WHEN sum(stock_value) > 0 THEN sum(coverage_days * CAST(stock_value AS DOUBLE)) / CAST(sum(stock_value) AS DOUBLE)
            ELSE 0.0 END AS weighted_coverage
FROM coverage WHERE qty_90 > 0 AND on_hand * 90 < 999 * qty_90
