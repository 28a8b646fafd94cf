SELECT id AS codigo, nome AS municipio, uf_sigla AS uf, uf_nome AS estado, regiao_nome AS regiao,
       microrregiao_nome AS microrregiao, mesorregiao_nome AS mesorregiao, regiao_imediata_nome AS regiao_imediata,
       regiao_intermediaria_nome AS regiao_intermediaria
FROM cleaned_municipios WHERE strpos(lower(nome), 'santa') > 0
ORDER BY id LIMIT 1
