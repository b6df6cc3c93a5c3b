WITH /*clean_sales*/
SELECT sku, product_name, on_hand, cost, stock_value, days_without_sale, abc,
       CASE WHEN on_hand = 0 THEN 'stockout'
            WHEN abc = 'A' AND days_without_sale < 30 THEN 'hero'
            WHEN days_without_sale > 90 AND stock_value > 500 THEN 'dead_critical'
            WHEN days_without_sale > 90 THEN 'slow' ELSE 'normal' END AS strategic_status
FROM health
