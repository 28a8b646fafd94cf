, g AS (
    SELECT d.sigla_uf AS uf, count(DISTINCT d.id) AS qd, count(*) AS n, sum(e.valor_liquido) AS s
    FROM cleaned_despesas e JOIN dim_deputado d ON e.id_deputado = d.id
    WHERE e.data_documento >= DATE '2024-01-01' AND e.data_documento < DATE '2025-01-01'
    GROUP BY d.sigla_uf
)
SELECT CASE WHEN uf IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
            WHEN uf IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
            WHEN uf IN ('DF', 'GO', 'MT', 'MS') THEN 'Centro-Oeste'
            WHEN uf IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
            WHEN uf IN ('PR', 'RS', 'SC') THEN 'Sul' END AS regiao,
       uf, qd::BIGINT AS qtd_deputados, s::DECIMAL(25,2) AS total_gasto,
       (sign(s) * ((2 * abs(s * 100)::HUGEINT + qd) // (2 * qd)))::DECIMAL(38,0) * 0.01 AS gasto_per_capita_deputado,
       (sign(s) * ((2 * abs(s * 100)::HUGEINT + n) // (2 * n)))::DECIMAL(38,0) * 0.01 AS gasto_medio_despesa
FROM g
