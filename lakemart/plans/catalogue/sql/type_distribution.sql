, t AS (SELECT c.id, x.type_name AS tipo, x.slot FROM creature_current c, unnest(c.types) u(x))
SELECT tipo, count(DISTINCT id) FILTER (WHERE slot = 1)::BIGINT AS tipo_primario,
       count(DISTINCT id) FILTER (WHERE slot = 2)::BIGINT AS tipo_secundario,
       (count(DISTINCT id) FILTER (WHERE slot = 1) + count(DISTINCT id) FILTER (WHERE slot = 2))::BIGINT AS total
FROM t GROUP BY tipo
