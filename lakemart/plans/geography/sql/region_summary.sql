SELECT regiao_id, mode(regiao_nome ORDER BY regiao_nome) AS regiao, count(DISTINCT uf_id)::BIGINT AS qtd_estados,
       count(DISTINCT id)::BIGINT AS qtd_municipios,
       array_to_string(list_sort(list_distinct(list(uf_sigla))), ', ') AS siglas_estados
FROM cleaned_municipios WHERE regiao_id IS NOT NULL AND uf_id IS NOT NULL
GROUP BY regiao_id
