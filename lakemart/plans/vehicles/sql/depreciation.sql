, m AS (
    SELECT id_modelo,
           CASE WHEN regexp_matches(substr(id_ano, 1, 4), '^[0-9]+$') THEN substr(id_ano, 1, 4)::INTEGER END AS ano_fabricacao,
           avg(preco)::DOUBLE AS preco_medio
    FROM priced WHERE preco > 0 GROUP BY ALL
),
w AS (SELECT *, lead(preco_medio) OVER (PARTITION BY id_modelo ORDER BY ano_fabricacao) AS newer FROM m)
SELECT id_modelo, ano_fabricacao, preco_medio, newer - preco_medio AS depreciacao_absoluta,
       round((newer - preco_medio) / newer * 100, 2) AS depreciacao_percentual
FROM w
