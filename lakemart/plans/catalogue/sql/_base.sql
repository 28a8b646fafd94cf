WITH RECURSIVE
ok AS (
    SELECT * FROM api_pages WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY collected_at DESC) = 1
),
lists AS (
    SELECT endpoint, url, json_extract_string(body, '$.next') AS nxt, body
    FROM ok WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
),
starts AS (
    SELECT l.* FROM lists l
    WHERE NOT EXISTS (SELECT 1 FROM lists o WHERE o.endpoint = l.endpoint AND o.nxt = l.url)
),
chain(endpoint, url, nxt, body) AS (
    SELECT * FROM starts
    UNION
    SELECT l.* FROM chain c JOIN lists l ON l.endpoint = c.endpoint AND l.url = c.nxt
),
raw_items AS (
    SELECT c.endpoint, regexp_extract(json_extract_string(e.value, '$.url'), '([^/]+)/*$', 1) AS seg,
           json_extract_string(e.value, '$.name') AS name
    FROM chain c, json_each(c.body, '$.results') e
),
items AS (
    SELECT endpoint, seg::BIGINT AS id, mode(name ORDER BY name) AS name
    FROM raw_items WHERE regexp_matches(seg, '^[0-9]+$')
    GROUP BY endpoint, seg::BIGINT
),
creature_current AS (
    SELECT * FROM creatures QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
),
dim_creature AS (
    SELECT id AS id_criatura, replace(lower(name), '-', '_') AS nome_criatura, is_default, species_id FROM creature_current
),
dim_ability AS (
    SELECT id AS id_ability, name AS nome_ability FROM items WHERE endpoint = 'ability'
),
dim_nature AS (
    SELECT json_extract(body, '$.id')::BIGINT AS id_nature, json_extract_string(body, '$.name') AS nome_nature,
           json_extract_string(body, '$.increased_stat.name') AS increased_stat,
           json_extract_string(body, '$.decreased_stat.name') AS decreased_stat
    FROM ok
    WHERE endpoint = 'nature' AND json_valid(body) AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (PARTITION BY json_extract(body, '$.id')::BIGINT ORDER BY collected_at DESC) = 1
),
bridge AS (
    SELECT DISTINCT c.id AS id_criatura, a.ability_id AS id_ability, a.is_hidden AS eh_habilidade_oculta, a.slot AS slot
    FROM creature_current c, unnest(c.abilities) u(a)
),
stat_rows AS (
    SELECT c.id, s.stat_name, s.base_stat FROM creature_current c, unnest(c.stats) u(s)
)
