, t AS (
    SELECT *, CASE WHEN regexp_matches(data_hora_registro, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?$')
                   THEN try_cast(replace(data_hora_registro, 'T', ' ') AS TIMESTAMP) END AS ts
    FROM votes
)
SELECT DISTINCT ON (id) id, data, data_hora_registro, sigla_orgao, id_orgao, uri_orgao, uri_evento, proposicao_cod_tipo,
       proposicao_numero, proposicao_ano, uri_proposicao_votada, aprovacao, objeto_votacao
FROM t WHERE ts IS NULL OR ts > TIMESTAMP '2024-12-01 00:00:00'
