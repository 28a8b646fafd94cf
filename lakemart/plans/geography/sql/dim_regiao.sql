SELECT id_regiao, mode(sigla_regiao ORDER BY sigla_regiao) AS sigla_regiao, mode(nome_regiao ORDER BY nome_regiao) AS nome_regiao
FROM dim_estado WHERE id_regiao IS NOT NULL GROUP BY id_regiao
