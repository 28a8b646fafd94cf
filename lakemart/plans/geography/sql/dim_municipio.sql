SELECT id AS id_municipio, trim(nome) AS nome_municipio,
       microrregiao_id AS id_microrregiao, trim(microrregiao_nome) AS nome_microrregiao,
       mesorregiao_id AS id_mesorregiao, trim(mesorregiao_nome) AS nome_mesorregiao,
       regiao_imediata_id AS id_regiao_imediata, trim(regiao_imediata_nome) AS nome_regiao_imediata,
       regiao_intermediaria_id AS id_regiao_intermediaria, trim(regiao_intermediaria_nome) AS nome_regiao_intermediaria,
       uf_id AS id_estado, trim(uf_nome) AS nome_estado, uf_sigla AS sigla_estado,
       regiao_id AS id_regiao, trim(regiao_nome) AS nome_regiao, regiao_sigla AS sigla_regiao
FROM cleaned_municipios
