, d AS (SELECT DISTINCT id FROM deputies WHERE id IS NOT NULL),
m AS (SELECT unnest(generate_series(DATE '2024-09-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS m)
SELECT d.id AS id_deputado, year(m.m)::INTEGER AS ano, month(m.m)::INTEGER AS mes FROM d, m
