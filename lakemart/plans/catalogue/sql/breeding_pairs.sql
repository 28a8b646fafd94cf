, m AS (
    SELECT DISTINCT c.id, c.name, c.gender_rate, g.name AS grupo
    FROM creature_current c, unnest(c.egg_groups) u(g)
    WHERE g.name IS NOT NULL AND g.name NOT IN ('No Eggs', 'Ditto')
)
SELECT a.id AS id_1, a.name AS criatura_1, b.id AS id_2, b.name AS criatura_2, a.grupo AS grupo_compativel,
       CASE WHEN a.gender_rate BETWEEN 1 AND 7 AND b.gender_rate BETWEEN 1 AND 7 THEN 'Alta Compatibilidade'
            WHEN a.gender_rate IN (0, 8) OR b.gender_rate IN (0, 8) THEN 'Sem Gênero/Ditto Necessário'
            ELSE 'Média Compatibilidade' END AS nivel_compatibilidade
FROM m a JOIN m b ON a.grupo = b.grupo AND a.id < b.id
ORDER BY grupo_compativel, id_1, id_2
LIMIT 50
