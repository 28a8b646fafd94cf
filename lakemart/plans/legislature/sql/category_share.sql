, g AS (
    SELECT p.sigla AS partido, e.tipo_despesa, count(*) AS n, sum(e.valor_liquido) AS s
    FROM cleaned_despesas e
    JOIN dim_deputado d ON e.id_deputado = d.id
    JOIN dim_partido p ON d.sigla_partido = p.sigla
    WHERE e.data_documento >= DATE '2024-01-01' AND e.data_documento < DATE '2025-01-01'
    GROUP BY p.sigla, e.tipo_despesa
),
t AS (SELECT *, sum(s) OVER (PARTITION BY partido) AS pt FROM g)
SELECT partido, tipo_despesa, n::BIGINT AS qtd_despesas, s::DECIMAL(25,2) AS total_gasto,
       CASE WHEN pt <> 0 THEN
           (sign(s) * sign(pt) * ((2 * abs(s * 1000000)::HUGEINT + abs(pt * 100)::HUGEINT) // (2 * abs(pt * 100)::HUGEINT)))::DECIMAL(38,0) * 0.01
       END AS percentual_partido
FROM t
