, v AS (SELECT * FROM cleaned_votacoes WHERE data >= DATE '2024-01-01' AND data < DATE '2025-01-01'),
links AS (
    SELECT v.id, v.aprovacao, d.sigla_partido
    FROM v JOIN dim_deputado d ON v.objeto_votacao IS NOT NULL AND strpos(v.objeto_votacao, d.nome) > 0
),
g AS (
    SELECT p.sigla AS partido, count(*) AS total, count(*) FILTER (WHERE l.aprovacao = 1) AS ap
    FROM links l JOIN dim_partido p ON l.sigla_partido = p.sigla
    GROUP BY p.sigla
)
SELECT partido, total::BIGINT AS total_votacoes, ap::BIGINT AS votacoes_aprovadas,
       ((2 * ap * 10000 + total) // (2 * total))::DECIMAL(38,0) * 0.01 AS taxa_aprovacao_pct
FROM g
