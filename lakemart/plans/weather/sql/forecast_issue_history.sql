, history AS (
    SELECT f.latitude, f.longitude, f.time, f.fetched_at AS emitida_em, trim(f.uf, ' ') AS uf, trim(f.capital, ' ') AS capital,
           date_diff('day', f.fetched_at::DATE, f.day)::INTEGER AS antecedencia_dias,
           f.temperature_2m_max AS temperatura_max_prevista, f.temperature_2m_min AS temperatura_min_prevista,
           f.precipitation_sum AS precipitacao_prevista, o.temperature_2m_max AS temperatura_max_observada,
           f.temperature_2m_max - o.temperature_2m_max AS erro
    FROM (SELECT DISTINCT ON (latitude, longitude, time, fetched_at) *,
                 CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(time AS DATE) END AS day
          FROM forecasts) f
    LEFT JOIN chw o ON f.latitude = o.latitude AND f.longitude = o.longitude AND f.day = o.time
)
SELECT * FROM history
