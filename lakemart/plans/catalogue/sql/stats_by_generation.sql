, d AS (
    SELECT id,
           CASE WHEN id <= 151 THEN 'Gen 1 (Kanto)' WHEN id <= 251 THEN 'Gen 2 (Johto)' WHEN id <= 386 THEN 'Gen 3 (Hoenn)'
                WHEN id <= 493 THEN 'Gen 4 (Sinnoh)' WHEN id <= 649 THEN 'Gen 5 (Unova)' WHEN id <= 721 THEN 'Gen 6 (Kalos)'
                WHEN id <= 809 THEN 'Gen 7 (Alola)' WHEN id <= 905 THEN 'Gen 8 (Galar)' ELSE 'Gen 9+ (Paldea)' END AS geracao
    FROM creature_current WHERE is_default
)
SELECT d.geracao, count(DISTINCT d.id)::BIGINT AS qtd,
       round(avg(s.base_stat) FILTER (WHERE s.stat_name = 'hp'), 2) AS hp_medio,
       round(avg(s.base_stat) FILTER (WHERE s.stat_name = 'attack'), 2) AS attack_medio,
       round(avg(s.base_stat) FILTER (WHERE s.stat_name = 'defense'), 2) AS defense_medio,
       round(avg(s.base_stat) FILTER (WHERE s.stat_name = 'special-attack'), 2) AS sp_attack_medio,
       round(avg(s.base_stat) FILTER (WHERE s.stat_name = 'special-defense'), 2) AS sp_defense_medio,
       round(avg(s.base_stat) FILTER (WHERE s.stat_name = 'speed'), 2) AS speed_medio
FROM d LEFT JOIN stat_rows s ON d.id = s.id
GROUP BY d.geracao
