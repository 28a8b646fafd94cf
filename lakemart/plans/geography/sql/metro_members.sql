, j AS (
    SELECT b.id_regiao_metropolitana AS id, r.nome AS regiao_metropolitana, m.uf_sigla AS uf, m.id AS mid, m.nome AS mnome
    FROM metro_bridge b JOIN cleaned_municipios m ON b.id_municipio = m.id
    JOIN cleaned_regioes_metropolitanas r ON b.id_regiao_metropolitana = r.id
)
SELECT id, any_value(regiao_metropolitana) AS regiao_metropolitana, uf, count(DISTINCT mid)::BIGINT AS qtd_municipios,
       string_agg(mnome, ', ' ORDER BY mnome, mid) AS municipios
FROM j GROUP BY id, uf
