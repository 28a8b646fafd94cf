, d AS (SELECT DISTINCT * FROM expenses),
c AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE id_deputado IS NULL) AS id_deputado_present,
           count(*) FILTER (WHERE ano IS NULL) AS ano_present,
           count(*) FILTER (WHERE mes IS NULL) AS mes_present,
           count(*) FILTER (WHERE NOT coalesce(valor_documento > 0, false)) AS valor_positivo,
           count(*) FILTER (WHERE NOT coalesce(regexp_matches(substr(data_documento, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                      AND try_cast(substr(data_documento, 1, 10) AS DATE) IS NOT NULL, false)) AS data_documento_valida,
           count(*) FILTER (WHERE cod_documento IS NULL) AS cod_documento_present
    FROM d
)
SELECT rule, violations::BIGINT AS violations, total::BIGINT AS total
FROM c UNPIVOT (violations FOR rule IN (id_deputado_present, ano_present, mes_present, valor_positivo,
                                        data_documento_valida, cod_documento_present))
