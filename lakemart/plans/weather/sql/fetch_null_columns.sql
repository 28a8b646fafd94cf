, g AS (
    SELECT latitude, longitude, fetched_at, count(*) AS linhas,
           count(elevation) AS elevation, count(timezone) AS timezone, count(european_aqi) AS european_aqi,
           count(us_aqi) AS us_aqi, count(pm10) AS pm10, count(pm2_5) AS pm2_5, count(carbon_monoxide) AS carbon_monoxide,
           count(nitrogen_dioxide) AS nitrogen_dioxide, count(sulphur_dioxide) AS sulphur_dioxide, count(ozone) AS ozone,
           count(uv_index) AS uv_index
    FROM air_quality GROUP BY 1, 2, 3
)
SELECT latitude, longitude, fetched_at, coluna, linhas::BIGINT AS linhas
FROM g UNPIVOT (n FOR coluna IN (elevation, timezone, european_aqi, us_aqi, pm10, pm2_5, carbon_monoxide,
                                 nitrogen_dioxide, sulphur_dioxide, ozone, uv_index))
WHERE n = 0
