WITH /*clean_sales*/
SELECT order_id AS numero_pedido, total AS valor_rs, status, strftime(created_at, '%d/%m/%Y') AS data
FROM valid WHERE status IN ('em aberto', 'atrasado')
ORDER BY total DESC, order_id ASC NULLS LAST
