, s AS (SELECT min(id_marca) AS start FROM vehicle_prices)
SELECT DISTINCT id_marca, id_modelo, (floor((id_marca - s.start) / 5) + 1)::BIGINT AS run
FROM vehicle_prices, s WHERE id_marca >= s.start
