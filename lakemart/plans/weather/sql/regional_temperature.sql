SELECT r.regiao, strftime(h.time, '%Y-%m') AS mes_ano, count(DISTINCT (h.capital, h.uf))::BIGINT AS qtd_capitais,
       round(avg(h.temperature_2m_mean), 2) AS temp_media, round(min(h.temperature_2m_mean), 2) AS temp_minima,
       round(max(h.temperature_2m_mean), 2) AS temp_maxima
FROM chw h LEFT JOIN regions r ON h.uf = r.uf
WHERE h.time >= DATE '2024-12-31' - INTERVAL 365 DAY AND h.time <= DATE '2024-12-31'
GROUP BY 1, 2
