WITH groupings AS (
    SELECT DISTINCT ON (tipo, id) tipo, id, nome, CASE WHEN json_valid(municipios) THEN municipios END AS list FROM regional_groupings
),
members AS (
    SELECT tipo, g.id AS id_grupo, nome AS nome_grupo, e.value AS doc, e.key::INT AS place
    FROM groupings g, json_each(g.list) e WHERE json_type(g.list) = 'ARRAY'
)
SELECT tipo, id_grupo,
       CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.id')::BIGINT END AS id_municipio,
       trim(nome_grupo, ' ') AS nome_grupo, trim(json_extract_string(doc, '$.nome'), ' ') AS nome_municipio,
       CASE WHEN json_type(doc, '$.UF.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.UF.id')::BIGINT END AS id_estado,
       trim(json_extract_string(doc, '$.UF.nome'), ' ') AS nome_estado,
       trim(json_extract_string(doc, '$.UF.sigla'), ' ') AS sigla_estado,
       CASE WHEN json_type(doc, '$.UF.regiao.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.UF.regiao.id')::BIGINT END AS id_regiao,
       trim(json_extract_string(doc, '$.UF.regiao.nome'), ' ') AS nome_regiao,
       trim(json_extract_string(doc, '$.UF.regiao.sigla'), ' ') AS sigla_regiao
FROM members WHERE id_municipio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tipo, id_grupo, id_municipio ORDER BY place) = 1
