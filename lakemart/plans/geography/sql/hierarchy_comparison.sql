SELECT uf_sigla AS uf, count(DISTINCT microrregiao_nome)::BIGINT AS qtd_microrregioes,
       count(DISTINCT mesorregiao_nome)::BIGINT AS qtd_mesorregioes,
       count(DISTINCT regiao_imediata_nome)::BIGINT AS qtd_regioes_imediatas,
       count(DISTINCT regiao_intermediaria_nome)::BIGINT AS qtd_regioes_intermediarias
FROM cleaned_municipios WHERE uf_sigla IS NOT NULL GROUP BY uf_sigla
