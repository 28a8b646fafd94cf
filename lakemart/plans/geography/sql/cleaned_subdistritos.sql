WITH latest AS (
    SELECT id, nome, CASE WHEN json_valid(distrito) THEN distrito END AS doc
    FROM district_snapshots WHERE nivel = 'subdistrito'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY data_ingestao DESC) = 1
)
SELECT id AS id_subdistrito, trim(nome, ' ') AS nome_subdistrito,
       CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.id')::BIGINT END AS id_distrito,
       trim(json_extract_string(doc, '$.nome'), ' ') AS nome_distrito,
       CASE WHEN json_type(doc, '$.municipio.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.municipio.id')::BIGINT END AS id_municipio,
       trim(json_extract_string(doc, '$.municipio.nome'), ' ') AS nome_municipio,
       CASE WHEN json_type(doc, '$.municipio.microrregiao.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.municipio.microrregiao.id')::BIGINT END AS id_microrregiao,
       trim(json_extract_string(doc, '$.municipio.microrregiao.nome'), ' ') AS nome_microrregiao,
       CASE WHEN json_type(doc, '$.municipio.microrregiao.mesorregiao.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.municipio.microrregiao.mesorregiao.id')::BIGINT END AS id_mesorregiao,
       trim(json_extract_string(doc, '$.municipio.microrregiao.mesorregiao.nome'), ' ') AS nome_mesorregiao,
       CASE WHEN json_type(doc, '$.municipio."regiao-imediata".id') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.municipio."regiao-imediata".id')::BIGINT END AS id_regiao_imediata,
       trim(json_extract_string(doc, '$.municipio."regiao-imediata".nome'), ' ') AS nome_regiao_imediata,
       CASE WHEN json_type(doc, '$.municipio."regiao-imediata"."regiao-intermediaria".id') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.municipio."regiao-imediata"."regiao-intermediaria".id')::BIGINT END AS id_regiao_intermediaria,
       trim(json_extract_string(doc, '$.municipio."regiao-imediata"."regiao-intermediaria".nome'), ' ') AS nome_regiao_intermediaria,
       CASE WHEN json_type(doc, '$.municipio.microrregiao.mesorregiao.UF.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.municipio.microrregiao.mesorregiao.UF.id')::BIGINT END AS id_estado,
       trim(json_extract_string(doc, '$.municipio.microrregiao.mesorregiao.UF.nome'), ' ') AS nome_estado,
       trim(json_extract_string(doc, '$.municipio.microrregiao.mesorregiao.UF.sigla'), ' ') AS sigla_estado,
       CASE WHEN json_type(doc, '$.municipio.microrregiao.mesorregiao.UF.regiao.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(doc, '$.municipio.microrregiao.mesorregiao.UF.regiao.id')::BIGINT END AS id_regiao,
       trim(json_extract_string(doc, '$.municipio.microrregiao.mesorregiao.UF.regiao.nome'), ' ') AS nome_regiao,
       trim(json_extract_string(doc, '$.municipio.microrregiao.mesorregiao.UF.regiao.sigla'), ' ') AS sigla_regiao
FROM latest
