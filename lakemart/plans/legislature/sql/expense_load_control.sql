WITH
latest AS (
    SELECT id_deputado, ano, mes, pagina, arg_max(status, requested_at) AS status,
           arg_max(coalesce(paginas, 0), requested_at) AS paginas
    FROM expense_requests GROUP BY ALL
),
months AS (
    SELECT id_deputado, ano, mes, greatest(coalesce(max(paginas) FILTER (pagina = 1), 1), 1) AS n FROM latest GROUP BY ALL
),
lost AS (
    SELECT m.id_deputado, m.ano, m.mes, count(*) AS paginas_perdidas
    FROM (SELECT *, unnest(range(1, n + 1)) AS pagina FROM months) m LEFT JOIN latest l USING (id_deputado, ano, mes, pagina)
    WHERE l.status IS NULL OR l.status NOT IN (200, 404) GROUP BY ALL
),
mark AS (
    SELECT coalesce((SELECT min(make_date(ano::INT, mes::INT, 1)) FROM lost),
                    (SELECT max(make_date(ano::INT, mes::INT, 1)) FROM months)) AS marca
),
asked AS (
    SELECT id AS id_deputado, year(m) AS ano, month(m) AS mes
    FROM (SELECT DISTINCT id FROM deputies), (SELECT unnest(generate_series(marca, DATE '2025-01-01', INTERVAL 1 MONTH)) AS m FROM mark)
    UNION SELECT id_deputado, ano, mes FROM lost
),
tried AS (
    SELECT id_deputado, ano, mes, count(*) AS tentativas
    FROM (SELECT DISTINCT id_deputado, ano, mes, pagina, requested_at FROM expense_requests) GROUP BY ALL
)
SELECT a.id_deputado, a.ano::INT AS ano, a.mes::INT AS mes, marca, coalesce(paginas_perdidas, 0) AS paginas_perdidas,
       coalesce(tentativas, 0) AS tentativas
FROM asked a CROSS JOIN mark LEFT JOIN lost l ON l.id_deputado = a.id_deputado AND l.ano = a.ano AND l.mes = a.mes
LEFT JOIN tried t ON t.id_deputado = a.id_deputado AND t.ano = a.ano AND t.mes = a.mes
