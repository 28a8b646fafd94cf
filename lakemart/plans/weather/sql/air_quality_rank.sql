, m AS (
    SELECT capital, uf, round(avg(pm2_5), 2) AS pm25_media, round(avg(pm10), 2) AS pm10_media,
           round(avg(nitrogen_dioxide), 2) AS no2_media, round(avg(ozone), 2) AS o3_media
    FROM caq WHERE time::DATE >= DATE '2024-12-31' - INTERVAL 365 DAY AND time::DATE <= DATE '2024-12-31'
    GROUP BY capital, uf
),
s AS (
    SELECT *, round(pm25_media / 50 * 25 + pm10_media / 100 * 25 + no2_media / 100 * 25 + o3_media / 150 * 25, 2) AS score_poluicao
    FROM m WHERE pm25_media IS NOT NULL AND pm10_media IS NOT NULL AND no2_media IS NOT NULL AND o3_media IS NOT NULL
)
SELECT s.capital, s.uf, r.regiao, pm25_media, pm10_media, score_poluicao,
       CASE WHEN score_poluicao <= 25 THEN 'Excelente' WHEN score_poluicao <= 50 THEN 'Boa'
            WHEN score_poluicao <= 75 THEN 'Regular' ELSE 'Ruim' END AS classificacao
FROM s LEFT JOIN regions r ON s.uf = r.uf
ORDER BY score_poluicao, s.capital, s.uf
LIMIT 10
