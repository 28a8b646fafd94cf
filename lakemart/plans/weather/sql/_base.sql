WITH
hw AS (
    SELECT * FROM weather_daily WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, time ORDER BY fetched_at DESC) = 1
),
df AS (
    SELECT * FROM forecasts WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, time ORDER BY fetched_at DESC) = 1
),
aq AS (
    SELECT * FROM air_quality WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, time ORDER BY fetched_at DESC) = 1
),
chw AS (
    SELECT trim(uf, ' ') AS uf, trim(capital, ' ') AS capital, latitude, longitude, elevation,
           CASE WHEN strpos(trim(timezone, ' '), '/') > 0 THEN split_part(trim(timezone, ' '), '/', 1) ELSE trim(timezone, ' ') END AS timezone_continente,
           CASE WHEN strpos(trim(timezone, ' '), '/') > 0 THEN substr(trim(timezone, ' '), strpos(trim(timezone, ' '), '/') + 1) END AS timezone_estado,
           CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(time AS DATE) END AS time,
           weather_code::INTEGER AS weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean,
           precipitation_sum, wind_speed_10m_max
    FROM hw
),
cdf AS (
    SELECT trim(uf, ' ') AS uf, trim(capital, ' ') AS capital, latitude, longitude, elevation,
           CASE WHEN strpos(trim(timezone, ' '), '/') > 0 THEN split_part(trim(timezone, ' '), '/', 1) ELSE trim(timezone, ' ') END AS timezone_continente,
           CASE WHEN strpos(trim(timezone, ' '), '/') > 0 THEN substr(trim(timezone, ' '), strpos(trim(timezone, ' '), '/') + 1) END AS timezone_estado,
           utc_offset_seconds,
           CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(time AS DATE) END AS time,
           weather_code::VARCHAR AS weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean,
           precipitation_sum, wind_speed_10m_max,
           CASE WHEN regexp_matches(sunrise, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$') THEN try_cast(replace(sunrise, 'T', ' ') AS TIMESTAMP) END AS sunrise,
           CASE WHEN regexp_matches(sunset, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$') THEN try_cast(replace(sunset, 'T', ' ') AS TIMESTAMP) END AS sunset
    FROM df
),
caq AS (
    SELECT trim(uf, ' ') AS uf, trim(capital, ' ') AS capital, latitude, longitude, elevation,
           CASE WHEN strpos(trim(timezone, ' '), '/') > 0 THEN split_part(trim(timezone, ' '), '/', 1) ELSE trim(timezone, ' ') END AS timezone_continente,
           CASE WHEN strpos(trim(timezone, ' '), '/') > 0 THEN substr(trim(timezone, ' '), strpos(trim(timezone, ' '), '/') + 1) END AS timezone_estado,
           CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS time,
           european_aqi::INTEGER AS european_aqi, us_aqi::INTEGER AS us_aqi, pm10, pm2_5, carbon_monoxide,
           nitrogen_dioxide, sulphur_dioxide, ozone, uv_index
    FROM aq
),
regions AS (
    SELECT * FROM (VALUES
        ('AC', 'Norte'), ('AP', 'Norte'), ('AM', 'Norte'), ('PA', 'Norte'), ('RO', 'Norte'), ('RR', 'Norte'), ('TO', 'Norte'),
        ('AL', 'Nordeste'), ('BA', 'Nordeste'), ('CE', 'Nordeste'), ('MA', 'Nordeste'), ('PB', 'Nordeste'),
        ('PE', 'Nordeste'), ('PI', 'Nordeste'), ('RN', 'Nordeste'), ('SE', 'Nordeste'),
        ('DF', 'Centro-Oeste'), ('GO', 'Centro-Oeste'), ('MT', 'Centro-Oeste'), ('MS', 'Centro-Oeste'),
        ('ES', 'Sudeste'), ('MG', 'Sudeste'), ('RJ', 'Sudeste'), ('SP', 'Sudeste'),
        ('PR', 'Sul'), ('RS', 'Sul'), ('SC', 'Sul')) t(uf, regiao)
)
