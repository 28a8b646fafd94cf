, b AS (SELECT DISTINCT id_marca FROM vehicle_prices WHERE id_marca IS NOT NULL ORDER BY id_marca LIMIT 5)
SELECT DISTINCT id_marca, id_modelo FROM vehicle_prices WHERE id_marca IN (SELECT id_marca FROM b)
