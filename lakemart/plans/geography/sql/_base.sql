WITH
towns AS (SELECT DISTINCT * FROM town_snapshots),
versions AS (
    SELECT * FROM (
        SELECT *,
               row_number() OVER w AS rn,
               lag(nome) OVER w AS p_nome, lag(microrregiao) OVER w AS p_mi, lag(regiao_imediata) OVER w AS p_im
        FROM towns WINDOW w AS (PARTITION BY id ORDER BY data_ingestao)
    )
    WHERE rn = 1 OR nome IS DISTINCT FROM p_nome OR microrregiao IS DISTINCT FROM p_mi
          OR regiao_imediata IS DISTINCT FROM p_im
),
town_current AS (
    SELECT id, nome, microrregiao, regiao_imediata, data_ingestao FROM versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY data_ingestao DESC) = 1
),
parsed AS (
    SELECT id, trim(nome, ' ') AS nome,
           CASE WHEN json_valid(microrregiao) THEN microrregiao END AS mi,
           CASE WHEN json_valid(regiao_imediata) THEN regiao_imediata END AS im
    FROM town_current
),
cleaned_municipios AS (
    SELECT id, nome,
           CASE WHEN json_type(mi, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(mi, '$.id')::BIGINT END AS microrregiao_id,
           json_extract_string(mi, '$.nome') AS microrregiao_nome,
           CASE WHEN json_type(mi, '$.mesorregiao.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(mi, '$.mesorregiao.id')::BIGINT END AS mesorregiao_id,
           json_extract_string(mi, '$.mesorregiao.nome') AS mesorregiao_nome,
           CASE WHEN json_type(mi, '$.mesorregiao.UF.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(mi, '$.mesorregiao.UF.id')::BIGINT END AS uf_id,
           json_extract_string(mi, '$.mesorregiao.UF.sigla') AS uf_sigla,
           json_extract_string(mi, '$.mesorregiao.UF.nome') AS uf_nome,
           CASE WHEN json_type(mi, '$.mesorregiao.UF.regiao.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(mi, '$.mesorregiao.UF.regiao.id')::BIGINT END AS regiao_id,
           json_extract_string(mi, '$.mesorregiao.UF.regiao.sigla') AS regiao_sigla,
           json_extract_string(mi, '$.mesorregiao.UF.regiao.nome') AS regiao_nome,
           CASE WHEN json_type(im, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(im, '$.id')::BIGINT END AS regiao_imediata_id,
           json_extract_string(im, '$.nome') AS regiao_imediata_nome,
           CASE WHEN json_type(im, '$."regiao-intermediaria".id') IN ('BIGINT', 'UBIGINT') THEN json_extract(im, '$."regiao-intermediaria".id')::BIGINT END AS regiao_intermediaria_id,
           json_extract_string(im, '$."regiao-intermediaria".nome') AS regiao_intermediaria_nome
    FROM parsed
),
state_rows AS (
    SELECT CASE WHEN json_type(s, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(s, '$.id')::BIGINT END AS id_estado,
           json_extract_string(s, '$.sigla') AS sigla_estado, json_extract_string(s, '$.nome') AS nome_estado,
           CASE WHEN json_type(s, '$.regiao.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(s, '$.regiao.id')::BIGINT END AS id_regiao,
           json_extract_string(s, '$.regiao.sigla') AS sigla_regiao, json_extract_string(s, '$.regiao.nome') AS nome_regiao
    FROM (
        SELECT json_extract(mi, '$.mesorregiao.UF') AS s FROM parsed
        UNION ALL SELECT json_extract(im, '$."regiao-intermediaria".UF') FROM parsed
    )
),
dim_estado AS (
    SELECT id_estado,
           mode(sigla_estado ORDER BY sigla_estado) AS sigla_estado, mode(nome_estado ORDER BY nome_estado) AS nome_estado,
           mode(id_regiao ORDER BY id_regiao) AS id_regiao, mode(sigla_regiao ORDER BY sigla_regiao) AS sigla_regiao,
           mode(nome_regiao ORDER BY nome_regiao) AS nome_regiao
    FROM state_rows WHERE id_estado IS NOT NULL GROUP BY id_estado
),
metro AS (
    SELECT DISTINCT ON (id) id, nome, CASE WHEN json_valid(uf) THEN uf END AS uf,
           CASE WHEN json_valid(municipios) THEN municipios END AS municipios
    FROM metro_areas
),
cleaned_regioes_metropolitanas AS (
    SELECT id, trim(nome, ' ') AS nome,
           CASE WHEN json_type(uf, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(uf, '$.id')::BIGINT END AS id_estado,
           json_extract_string(uf, '$.sigla') AS sigla_estado, json_extract_string(uf, '$.nome') AS nome_estado,
           CASE WHEN json_type(uf, '$.regiao.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(uf, '$.regiao.id')::BIGINT END AS id_regiao,
           json_extract_string(uf, '$.regiao.sigla') AS sigla_regiao, json_extract_string(uf, '$.regiao.nome') AS nome_regiao
    FROM metro
),
metro_bridge AS (
    SELECT id_regiao_metropolitana, id_municipio, min(nome_municipio) AS nome_municipio
    FROM (
        SELECT m.id AS id_regiao_metropolitana,
               CASE WHEN json_type(e.value, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract(e.value, '$.id')::BIGINT END AS id_municipio,
               json_extract_string(e.value, '$.nome') AS nome_municipio
        FROM metro m, json_each(m.municipios) e
        WHERE json_type(m.municipios) = 'ARRAY'
    )
    WHERE id_municipio IS NOT NULL
    GROUP BY ALL
)
