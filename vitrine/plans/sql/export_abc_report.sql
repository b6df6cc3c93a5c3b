WITH /*clean_sales*/
SELECT sku, product_name AS nome_do_produto, cost AS preco_custo, on_hand AS saldo_em_estoque,
       stock_value AS valor_total_travado, days_without_sale AS dias_sem_venda, abc AS classificacao_abc,
       CASE WHEN on_hand = 0 THEN '🚨 Ruptura'
            WHEN abc = 'A' AND days_without_sale < 30 THEN '💎 Produto Herói'
            WHEN days_without_sale > 90 AND stock_value > 500 THEN '💀 Estoque Morto (Crítico)'
            WHEN days_without_sale > 90 THEN '🐢 Estoque Lento' ELSE '📦 Normal' END AS area_status
FROM health
ORDER BY stock_value DESC, sku
