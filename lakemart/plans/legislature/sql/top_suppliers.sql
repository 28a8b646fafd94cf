, g AS (
    SELECT nome_fornecedor AS fornecedor, count(DISTINCT id_deputado) AS qd, count(*) AS n, sum(valor_liquido) AS s
    FROM cleaned_despesas
    WHERE data_documento >= DATE '2023-01-01' AND nome_fornecedor IS NOT NULL AND trim(nome_fornecedor, ' ') <> ''
    GROUP BY nome_fornecedor
    HAVING count(*) >= 50
)
SELECT fornecedor, qd::BIGINT AS qtd_deputados, n::BIGINT AS qtd_despesas, s::DECIMAL(25,2) AS total_recebido,
       (sign(s) * ((2 * abs(s * 100)::HUGEINT + n) // (2 * n)))::DECIMAL(38,0) * 0.01 AS valor_medio
FROM g
ORDER BY total_recebido DESC, fornecedor
LIMIT 30
