, days AS (
    SELECT time AS d FROM chw WHERE time IS NOT NULL
    UNION SELECT time FROM cdf WHERE time IS NOT NULL
    UNION SELECT time::DATE FROM caq WHERE time IS NOT NULL
)
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS sk_data, d AS data, year(d)::INTEGER AS ano,
       month(d)::INTEGER AS mes, quarter(d)::INTEGER AS trimestre, (CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END)::INTEGER AS semestre,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][month(d)] AS nome_mes,
       dayofyear(d)::INTEGER AS dia_ano, weekofyear(d)::INTEGER AS semana_ano, (dayofweek(d) + 1)::INTEGER AS dia_semana,
       ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado'][dayofweek(d) + 1] AS nome_dia_semana,
       dayofweek(d) IN (0, 6) AS eh_fim_semana,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Verão' WHEN month(d) IN (3, 4, 5) THEN 'Outono'
            WHEN month(d) IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS estacao
FROM days
