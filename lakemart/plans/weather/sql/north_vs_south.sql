, p AS (
    SELECT r.regiao, year(h.time) AS ano, round(avg(h.temperature_2m_mean), 2) AS temp, round(avg(h.precipitation_sum), 2) AS precip
    FROM chw h JOIN regions r ON h.uf = r.uf
    WHERE r.regiao IN ('Norte', 'Sul') AND h.time >= DATE '2024-12-31' - INTERVAL 1825 DAY AND h.time <= DATE '2024-12-31'
    GROUP BY 1, 2
)
SELECT ano::INTEGER AS ano, max(temp) FILTER (WHERE regiao = 'Sul') AS temp_sul, max(temp) FILTER (WHERE regiao = 'Norte') AS temp_norte,
       round(max(temp) FILTER (WHERE regiao = 'Norte') - max(temp) FILTER (WHERE regiao = 'Sul'), 2) AS diferenca_temperatura,
       max(precip) FILTER (WHERE regiao = 'Sul') AS precip_sul, max(precip) FILTER (WHERE regiao = 'Norte') AS precip_norte
FROM p GROUP BY ano
