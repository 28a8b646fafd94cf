, hours AS (
    SELECT *, count(pm2_5) OVER w AS n, avg(pm2_5) OVER w AS media
    FROM caq WHERE time IS NOT NULL
    WINDOW w AS (PARTITION BY latitude, longitude ORDER BY time RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW)
),
critical AS (
    SELECT *, time - to_hours(row_number() OVER (PARTITION BY latitude, longitude ORDER BY time)) AS run
    FROM hours WHERE n >= 18 AND round(media, 3) > 15
)
SELECT latitude, longitude, arg_min(capital, time) AS capital, arg_min(uf, time) AS uf, min(time) AS inicio, max(time) AS fim,
       count(*) AS horas, max(media) AS pico
FROM critical GROUP BY latitude, longitude, run
