SELECT CASE WHEN id_ano LIKE '%-1' THEN 'Gasolina' WHEN id_ano LIKE '%-2' THEN 'Álcool'
            WHEN id_ano LIKE '%-3' THEN 'Diesel' ELSE 'Outros' END AS tipo_combustivel,
       count(*)::BIGINT AS qtd_veiculos,
       ((2 * sum(preco * 100)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38,0) * 0.01 AS preco_medio,
       min(preco) AS preco_minimo, max(preco) AS preco_maximo
FROM priced WHERE preco > 0
GROUP BY 1
