WITH /*clean_sales*/
SELECT sku, qty_90, CAST(qty_90 AS DOUBLE) / 90.0 AS daily_qty FROM velocity
