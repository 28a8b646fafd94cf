, s AS (
    SELECT id_modelo, id_ano, id_referencia, preco,
           lag(preco) OVER (PARTITION BY id_modelo, id_ano ORDER BY id_referencia) AS prev,
           row_number() OVER (PARTITION BY id_modelo, id_ano ORDER BY id_referencia DESC) AS rn
    FROM priced WHERE preco IS NOT NULL
)
SELECT s.id_modelo, s.id_ano, s.id_referencia, r.ano_mes_referencia, s.preco AS preco_fipe, s.prev AS preco_mes_anterior,
       CASE WHEN s.prev <> 0 THEN
           (sign(s.preco - s.prev) * sign(s.prev) * ((2 * abs((s.preco - s.prev) * 1000000)::HUGEINT + abs(s.prev * 100)::HUGEINT)
                                                      // (2 * abs(s.prev * 100)::HUGEINT)))::DECIMAL(38,0) * 0.01
       END AS variacao_percentual
FROM s LEFT JOIN cleaned_referencias r ON s.id_referencia = r.id_referencia
WHERE s.rn <= 12
