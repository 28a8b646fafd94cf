, totals AS (
    SELECT id_deputado, ano, mes, tipo_despesa, sum(valor_liquido)::DECIMAL(25,2) AS total_liquido
    FROM cleaned_despesas GROUP BY ALL
),
judged AS (
    SELECT *, avg(total_liquido) OVER w AS media, stddev_samp(total_liquido::DOUBLE) OVER w AS desvio
    FROM totals WINDOW w AS (PARTITION BY ano, mes, tipo_despesa)
)
SELECT id_deputado, nome, sigla_partido, ano, mes, tipo_despesa, total_liquido, media, desvio
FROM judged LEFT JOIN dim_deputado ON id_deputado = id
WHERE total_liquido - (media + 2 * desvio) >= 0.01
