WITH /*clean_sales*/
SELECT order_id, total, status, created_at FROM valid WHERE status IN ('em aberto', 'atrasado')
ORDER BY total DESC, order_id ASC NULLS LAST
