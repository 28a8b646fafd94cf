, latest AS (SELECT max(id_referencia) AS r FROM vehicle_prices)
SELECT DISTINCT v.id_marca, v.id_modelo, v.id_ano, latest.r AS id_referencia
FROM cleaned_fipe v, latest
WHERE NOT EXISTS (
    SELECT 1 FROM priced p
    WHERE p.id_marca = v.id_marca AND p.id_modelo = v.id_modelo AND p.id_ano = v.id_ano
      AND p.id_referencia = latest.r AND p.preco > 0
)
