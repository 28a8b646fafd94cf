SELECT capital, uf,
       CASE WHEN month(time) IN (12, 1, 2) THEN 'Verão' WHEN month(time) IN (3, 4, 5) THEN 'Outono'
            WHEN month(time) IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS estacao,
       avg(temperature_2m_mean) AS temp_media, max(temperature_2m_mean) AS temp_maxima, min(temperature_2m_mean) AS temp_minima,
       sum(precipitation_sum) AS precipitacao_total
FROM chw WHERE time IS NOT NULL AND year(time) = 2024
GROUP BY 1, 2, 3
