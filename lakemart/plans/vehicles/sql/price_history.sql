, facts AS (
    SELECT p.id_marca, p.id_modelo, p.ano_modelo, p.combustivel, p.codigo_fipe, p.id_referencia, p.preco AS valor_fipe
    FROM priced p WHERE p.preco IS NOT NULL
),
named AS (
    SELECT b.nome_marca, m.nome_modelo, f.*
    FROM facts f JOIN dim_marca b ON f.id_marca = b.id_marca JOIN dim_modelo m ON f.id_modelo = m.id_modelo
),
pick AS (
    SELECT nome_marca, nome_modelo, ano_modelo FROM named
    WHERE nome_marca IS NOT NULL AND nome_modelo IS NOT NULL AND ano_modelo IS NOT NULL
    GROUP BY ALL ORDER BY count(*) DESC, nome_marca, nome_modelo, ano_modelo LIMIT 1
)
SELECT n.nome_marca, n.nome_modelo, n.ano_modelo, n.combustivel, n.codigo_fipe, r.ano_mes_referencia, n.valor_fipe
FROM named n JOIN pick USING (nome_marca, nome_modelo, ano_modelo)
JOIN cleaned_referencias r ON n.id_referencia = r.id_referencia
WHERE r.id_referencia IS NOT NULL
