, w AS (
    SELECT capital, uf, temperature_2m_mean AS t,
           avg(temperature_2m_mean) OVER f AS m, stddev_samp(temperature_2m_mean) OVER f AS s
    FROM chw WHERE time >= DATE '2024-12-31' - INTERVAL 365 DAY AND time <= DATE '2024-12-31'
    WINDOW f AS (PARTITION BY capital, uf ORDER BY time ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)
),
k AS (
    SELECT *, CASE WHEN t > m + 2 * s THEN 'Onda de Calor' WHEN t < m - 2 * s THEN 'Onda de Frio' ELSE 'Normal' END AS tipo_evento
    FROM w WHERE s IS NOT NULL
)
SELECT k.capital, k.uf, r.regiao, tipo_evento, count(*)::BIGINT AS qtd_eventos, round(avg(t), 2) AS temp_media_evento,
       round(min(t), 2) AS temp_minima_evento, round(max(t), 2) AS temp_maxima_evento
FROM k LEFT JOIN regions r ON k.uf = r.uf
WHERE tipo_evento <> 'Normal'
GROUP BY k.capital, k.uf, r.regiao, tipo_evento
