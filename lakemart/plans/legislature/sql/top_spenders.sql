, e AS (
    SELECT id_deputado, count(*) AS n, sum(valor_liquido) AS s
    FROM cleaned_despesas
    WHERE data_documento >= DATE '2024-01-01' AND data_documento < DATE '2025-01-01'
    GROUP BY id_deputado
)
SELECT d.id, d.nome AS deputado, d.sigla_partido AS partido, d.sigla_uf AS uf, e.n::BIGINT AS qtd_despesas,
       e.s::DECIMAL(25,2) AS total_gasto,
       (sign(e.s) * ((2 * abs(e.s * 100)::HUGEINT + e.n) // (2 * e.n)))::DECIMAL(38,0) * 0.01 AS valor_medio_despesa
FROM e JOIN dim_deputado d ON e.id_deputado = d.id
ORDER BY total_gasto DESC, d.id
LIMIT 20
