, g AS (
    SELECT p.sigla AS partido, d.sigla_uf AS uf, count(DISTINCT d.id) AS qd, count(*) AS n, sum(e.valor_liquido) AS s
    FROM cleaned_despesas e
    JOIN dim_deputado d ON e.id_deputado = d.id
    JOIN dim_partido p ON d.sigla_partido = p.sigla
    WHERE e.cod_documento IS NOT NULL AND e.data_documento >= DATE '2024-01-01' AND e.data_documento < DATE '2025-01-01'
    GROUP BY p.sigla, d.sigla_uf
)
SELECT partido, uf, qd::BIGINT AS qtd_deputados, s::DECIMAL(25,2) AS total_despesas,
       (sign(s) * ((2 * abs(s * 100)::HUGEINT + n) // (2 * n)))::DECIMAL(38,0) * 0.01 AS media_despesa
FROM g
