, r AS (
    SELECT id, name AS criatura,
           len(list_distinct(list_filter(coalesce(location_area_ids, []::BIGINT[]), lambda x: x IS NOT NULL)))::BIGINT AS qtd_locais
    FROM creature_current WHERE is_default
)
SELECT id, criatura, qtd_locais,
       CASE WHEN qtd_locais <= 3 THEN 'Muito Raro' WHEN qtd_locais <= 10 THEN 'Raro' WHEN qtd_locais <= 30 THEN 'Comum'
            ELSE 'Muito Comum' END AS raridade
FROM r WHERE qtd_locais > 0 ORDER BY qtd_locais, id LIMIT 20
