, t AS (
    SELECT c.id, c.name AS criatura,
           (SELECT sum(s.base_stat) FROM unnest(c.stats) u(s))::BIGINT AS total_stats,
           (SELECT max(s.base_stat) FROM unnest(c.stats) u(s) WHERE s.stat_name = 'hp') AS hp,
           (SELECT max(s.base_stat) FROM unnest(c.stats) u(s) WHERE s.stat_name = 'attack') AS attack,
           (SELECT max(s.base_stat) FROM unnest(c.stats) u(s) WHERE s.stat_name = 'defense') AS defense,
           (SELECT max(s.base_stat) FROM unnest(c.stats) u(s) WHERE s.stat_name = 'special-attack') AS sp_attack,
           (SELECT max(s.base_stat) FROM unnest(c.stats) u(s) WHERE s.stat_name = 'special-defense') AS sp_defense,
           (SELECT max(s.base_stat) FROM unnest(c.stats) u(s) WHERE s.stat_name = 'speed') AS speed
    FROM creature_current c WHERE len(c.stats) > 0
)
SELECT * FROM t ORDER BY total_stats DESC NULLS LAST, id LIMIT 10
