, g AS (
    SELECT strftime(data_documento, '%Y-%m') AS mes_ano, count(DISTINCT id_deputado) AS qd, count(*) AS n,
           sum(valor_liquido) AS s
    FROM cleaned_despesas
    WHERE data_documento >= DATE '2024-12-31' - INTERVAL 730 DAY
    GROUP BY 1
)
SELECT mes_ano, qd::BIGINT AS qtd_deputados_ativos, n::BIGINT AS qtd_despesas, s::DECIMAL(25,2) AS total_gasto,
       (sign(s) * ((2 * abs(s * 100)::HUGEINT + n) // (2 * n)))::DECIMAL(38,0) * 0.01 AS valor_medio,
       (sign(s) * ((2 * abs(s * 100)::HUGEINT + qd) // (2 * qd)))::DECIMAL(38,0) * 0.01 AS gasto_medio_por_deputado
FROM g
