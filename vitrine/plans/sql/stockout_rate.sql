WITH /*clean_sales*/
SELECT count(*) FILTER (WHERE on_hand = 0) AS items_out_of_stock,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE on_hand = 0) AS DOUBLE) * 100.0 / count(*) ELSE 0.0 END AS out_of_stock_pct
FROM valued
