, g AS (
    SELECT b.nome_marca AS marca, count(DISTINCT p.id_modelo) AS qm, count(*) AS n, sum(p.preco) AS s,
           min(p.preco) AS lo, max(p.preco) AS hi
    FROM priced p JOIN dim_marca b ON p.id_marca = b.id_marca
    WHERE p.preco > 0
    GROUP BY b.nome_marca
)
SELECT marca, qm::BIGINT AS qtd_modelos,
       ((2 * (s * 100)::HUGEINT + n) // (2 * n))::DECIMAL(38,0) * 0.01 AS preco_medio,
       lo AS preco_minimo, hi AS preco_maximo
FROM g ORDER BY preco_medio DESC, marca LIMIT 10
