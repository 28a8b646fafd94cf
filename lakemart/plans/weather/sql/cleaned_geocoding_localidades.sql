WITH hits AS (
    SELECT capital, uf, collected_at, json_extract(body, '$.results[0]') AS h
    FROM landed_responses WHERE status = 200 AND endpoint = 'geocoding'
),
newest AS (
    SELECT *, (h->>'$.id')::BIGINT AS id, trim(h->>'$.timezone', ' ') AS tz FROM hits
    WHERE json_type(h, '$.id') IN ('BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (PARTITION BY (h->>'$.id')::BIGINT ORDER BY collected_at DESC, capital NULLS LAST, uf NULLS LAST) = 1
)
SELECT id, trim(capital, ' ') AS capital, upper(trim(uf, ' ')) AS uf, trim(h->>'$.name', ' ') AS name, (h->>'$.latitude')::DOUBLE AS latitude,
       (h->>'$.longitude')::DOUBLE AS longitude, (h->>'$.elevation')::DOUBLE AS elevation,
       CASE WHEN strpos(tz, '/') > 0 THEN split_part(tz, '/', 1) ELSE tz END AS timezone_continente,
       CASE WHEN strpos(tz, '/') > 0 THEN substr(tz, strpos(tz, '/') + 1) END AS timezone_estado,
       (h->>'$.population')::BIGINT AS population, trim(h->>'$.admin1', ' ') AS admin1, (h->>'$.admin1_id')::BIGINT AS admin1_id,
       trim(h->>'$.admin2', ' ') AS admin2, (h->>'$.admin2_id')::BIGINT AS admin2_id, trim(h->>'$.country', ' ') AS country,
       upper(trim(h->>'$.country_code', ' ')) AS country_code, (h->>'$.country_id')::BIGINT AS country_id, trim(h->>'$.feature_code', ' ') AS feature_code
FROM newest
