SELECT id_marca, id_modelo, id_ano, nome_ano,
       CASE WHEN regexp_matches(split_part(id_ano, '-', 1), '^-?[0-9]+$') THEN split_part(id_ano, '-', 1)::INTEGER END AS ano,
       CASE WHEN nome_ano IS NULL THEN NULL WHEN strpos(nome_ano, ' ') = 0 THEN ''
            ELSE substr(nome_ano, strpos(nome_ano, ' ') + 1) END AS combustivel_label
FROM (SELECT id_marca, id_modelo, id_ano, max((dt_ingestao, nome_ano)) AS newest FROM cleaned_fipe GROUP BY ALL) g,
     LATERAL (SELECT newest[2] AS nome_ano)
