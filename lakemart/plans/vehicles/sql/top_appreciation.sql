, r AS (
    SELECT id_modelo, preco,
           row_number() OVER (PARTITION BY id_marca, id_modelo, id_ano ORDER BY id_referencia DESC) AS rn
    FROM priced WHERE preco > 0
),
g AS (
    SELECT id_modelo, max(preco) FILTER (WHERE rn = 1) AS atual, max(preco) FILTER (WHERE rn = 6) AS antes
    FROM r WHERE rn <= 6 GROUP BY id_modelo
)
SELECT g.id_modelo, b.nome_marca AS marca, m.nome_modelo AS modelo, g.atual AS preco_atual, g.antes AS preco_6_meses_atras,
       (g.atual - g.antes)::DECIMAL(13,2) AS valorizacao_absoluta,
       ((2 * ((g.atual - g.antes) * 1000000)::HUGEINT + (g.antes * 100)::HUGEINT) // (2 * (g.antes * 100)::HUGEINT))::DECIMAL(38,0) * 0.01
           AS valorizacao_percentual
FROM g LEFT JOIN dim_modelo m ON g.id_modelo = m.id_modelo LEFT JOIN dim_marca b ON m.id_marca = b.id_marca
WHERE g.antes IS NOT NULL AND g.atual > g.antes
ORDER BY valorizacao_percentual DESC, g.id_modelo
LIMIT 20
