, g AS (
    SELECT regiao_id, mode(regiao_nome ORDER BY regiao_nome) AS regiao, count(DISTINCT uf_id) AS qe, count(DISTINCT id) AS qm
    FROM cleaned_municipios WHERE regiao_id IS NOT NULL AND uf_id IS NOT NULL GROUP BY regiao_id
),
t AS (SELECT sum(qm) AS total FROM g)
SELECT regiao_id, regiao, qe::BIGINT AS qtd_estados, qm::BIGINT AS qtd_municipios,
       ((2 * qm * 100 + qe) // (2 * qe))::DECIMAL(38,0) * 0.01 AS municipios_por_estado,
       ((2 * qm * 10000 + t.total) // (2 * t.total))::DECIMAL(38,0) * 0.01 AS percentual_brasil
FROM g, t
