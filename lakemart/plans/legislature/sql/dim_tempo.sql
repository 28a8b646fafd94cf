, days AS (
    SELECT data_documento AS d FROM cleaned_despesas WHERE data_documento IS NOT NULL
    UNION SELECT data FROM cleaned_votacoes WHERE data IS NOT NULL
)
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS sk_data, d AS data, year(d)::INTEGER AS ano,
       month(d)::INTEGER AS mes, quarter(d)::INTEGER AS trimestre,
       (CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END)::INTEGER AS semestre,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][month(d)] AS nome_mes,
       (dayofweek(d) + 1)::INTEGER AS dia_semana,
       ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado'][dayofweek(d) + 1]
           AS nome_dia_semana,
       dayofweek(d) IN (0, 6) AS eh_fim_semana
FROM days
