, spent AS (
    SELECT e.*, make_date(ano::INT, mes::INT, 1) + INTERVAL 1 MONTH AS fim FROM cleaned_despesas e
),
held AS (
    SELECT s.ano, s.id_deputado, s.valor_liquido,
           CASE WHEN EXISTS (SELECT 1 FROM deputy_periods p WHERE p.id = s.id_deputado AND p.valido_de < s.fim)
                THEN (SELECT arg_max(coalesce(sigla_partido, '<null>'), valido_de) FROM deputy_periods p WHERE p.id = s.id_deputado AND p.valido_de < s.fim)
                ELSE (SELECT max(coalesce(sigla_partido, '<null>')) FROM deputy_periods p WHERE p.id = s.id_deputado AND p.versao = 1) END AS partido
    FROM spent s
)
SELECT ano, nullif(partido, '<null>') AS sigla_partido, count(DISTINCT id_deputado) AS qtd_deputados, count(*) AS qtd_documentos,
       sum(valor_liquido)::DECIMAL(25,2) AS total_liquido
FROM held GROUP BY ano, nullif(partido, '<null>')
