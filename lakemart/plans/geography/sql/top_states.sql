, c AS (SELECT uf_id, count(*) AS n FROM cleaned_municipios WHERE uf_id IS NOT NULL GROUP BY uf_id),
t AS (SELECT count(*) AS total FROM cleaned_municipios)
SELECT s.sigla_estado AS uf, s.nome_estado AS estado, s.nome_regiao AS regiao, coalesce(c.n, 0)::BIGINT AS qtd_municipios,
       ((2 * coalesce(c.n, 0) * 10000 + t.total) // (2 * t.total))::DECIMAL(38,0) * 0.01 AS percentual_total
FROM dim_estado s LEFT JOIN c ON s.id_estado = c.uf_id, t
ORDER BY qtd_municipios DESC, uf
LIMIT 10
