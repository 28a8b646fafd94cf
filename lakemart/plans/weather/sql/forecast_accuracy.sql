, e AS (
    SELECT f.capital, f.uf, abs(f.temperature_2m_max - o.temperature_2m_max) AS erro
    FROM cdf f JOIN chw o ON f.capital = o.capital AND f.uf = o.uf AND f.time = o.time
    WHERE f.time >= DATE '2024-12-31' - INTERVAL 30 DAY AND f.time <= DATE '2024-12-31'
      AND f.temperature_2m_max IS NOT NULL AND o.temperature_2m_max IS NOT NULL
)
SELECT capital, uf, count(*)::BIGINT AS qtd_previsoes, round(avg(erro), 2) AS erro_medio, round(min(erro), 2) AS erro_minimo,
       round(max(erro), 2) AS erro_maximo,
       CASE WHEN avg(erro) <= 2 THEN 'Alta Acurácia' WHEN avg(erro) <= 5 THEN 'Boa Acurácia' ELSE 'Baixa Acurácia' END AS classificacao_acuracia
FROM e GROUP BY capital, uf
