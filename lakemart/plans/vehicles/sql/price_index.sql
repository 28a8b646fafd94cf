, facts AS (
    SELECT id_marca, id_modelo, ano_modelo, combustivel, codigo_fipe, id_referencia, preco::DOUBLE AS preco FROM priced WHERE preco > 0
),
periods AS (
    SELECT id_referencia, lag(id_referencia) OVER (ORDER BY id_referencia) AS before FROM (SELECT DISTINCT id_referencia FROM facts)
),
changes AS (
    SELECT p.id_referencia, count(b.preco) AS n, avg(ln(f.preco / b.preco)) AS mean
    FROM periods p JOIN facts f USING (id_referencia)
    LEFT JOIN facts b ON b.id_referencia = p.before AND b.id_marca = f.id_marca AND b.id_modelo = f.id_modelo
         AND b.ano_modelo = f.ano_modelo AND b.combustivel = f.combustivel AND b.codigo_fipe = f.codigo_fipe
    GROUP BY p.id_referencia
)
SELECT c.id_referencia, r.ano_mes_referencia, n AS veiculos_comparados, exp(mean) AS variacao,
       100 * exp(coalesce(sum(mean) OVER (ORDER BY c.id_referencia), 0)) AS indice
FROM changes c LEFT JOIN cleaned_referencias r USING (id_referencia)
