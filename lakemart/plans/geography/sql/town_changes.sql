, v AS (
    SELECT id, trim(nome, ' ') AS nome,
           CASE WHEN json_valid(microrregiao) AND json_type(microrregiao, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN json_extract(microrregiao, '$.id')::BIGINT END AS micro_id,
           (nome, microrregiao, regiao_imediata) AS content
    FROM versions
)
SELECT id, count(*)::BIGINT AS qtd_versoes, count(DISTINCT nome) > 1 AS renomeado, count(DISTINCT micro_id) > 1 AS mudou_microrregiao,
       count(DISTINCT content) < count(*) AS reverteu
FROM v GROUP BY id HAVING count(*) > 1
