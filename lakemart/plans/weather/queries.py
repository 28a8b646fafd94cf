"""Analytical queries over the weather mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions import iso_date, month_label, region_of, southern_season, trim_spaces
from lakemart.plans.weather.mart import WeatherMart

DEFAULT_AS_OF = dt.date(2024, 12, 31)

# Pollution score weights: each mean pollutant over its reference level, times 25.
POLLUTANT_REFERENCE = [("pm25_media", 50), ("pm10_media", 100), ("no2_media", 100), ("o3_media", 150)]
# Quality bands by score (upper bounds inclusive), and the label above the last bound.
QUALITY_BANDS = [(25, "Excelente"), (50, "Boa"), (75, "Regular")]
QUALITY_WORST = "Ruim"
# Forecast accuracy bands by mean absolute error in degrees.
ACCURACY_BANDS = [(2, "Alta Acurácia"), (5, "Boa Acurácia")]
ACCURACY_WORST = "Baixa Acurácia"
HEAT, COLD, NORMAL = "Onda de Calor", "Onda de Frio", "Normal"


def _between_days(col: Column, as_of: dt.date, days: int) -> Column:
    return (col >= F.lit(as_of - dt.timedelta(days=days))) & (col <= F.lit(as_of))


def _bands(value: Column, bands, worst: str) -> Column:
    out = None
    for bound, label in bands:
        out = F.when(value <= bound, label) if out is None else out.when(value <= bound, label)
    return out.otherwise(worst)


def regional_temperature(mart: WeatherMart, as_of: dt.date = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Monthly mean, minimum and maximum of the daily mean temperature per region over
    the last ``days`` days, with the number of places reporting."""
    rows = mart.cleaned_historical_weather.filter(_between_days(F.col("time"), as_of, days))
    grouped = rows.groupBy(region_of("uf").alias("regiao"), month_label("time").alias("mes_ano")).agg(
        F.count_distinct("capital", "uf").alias("qtd_capitais"),
        F.avg("temperature_2m_mean").alias("m"),
        F.min("temperature_2m_mean").alias("lo"),
        F.max("temperature_2m_mean").alias("hi"),
    )
    return grouped.select(
        "regiao",
        "mes_ano",
        F.col("qtd_capitais").cast("bigint"),
        F.round("m", 2).alias("temp_media"),
        F.round("lo", 2).alias("temp_minima"),
        F.round("hi", 2).alias("temp_maxima"),
    )


def air_quality_rank(mart: WeatherMart, as_of: dt.date = DEFAULT_AS_OF, days: int = 365, k: int = 10) -> DataFrame:
    """Places ranked by a pollution score built from their rounded yearly means of
    PM2.5, PM10, NO2 and ozone, each weighted against its reference level; the ``k`` cleanest
    with a quality band."""
    hours = mart.cleaned_air_quality.filter(_between_days(F.to_date("time"), as_of, days))
    means = hours.groupBy("capital", "uf").agg(
        F.round(F.avg("pm2_5"), 2).alias("pm25_media"),
        F.round(F.avg("pm10"), 2).alias("pm10_media"),
        F.round(F.avg("nitrogen_dioxide"), 2).alias("no2_media"),
        F.round(F.avg("ozone"), 2).alias("o3_media"),
    )
    complete = means.dropna(subset=[c for c, _ in POLLUTANT_REFERENCE])
    score = None
    for col, ref in POLLUTANT_REFERENCE:
        term = F.col(col) / ref * 25
        score = term if score is None else score + term
    scored = complete.withColumn("score_poluicao", F.round(score, 2))
    out = scored.select(
        "capital",
        "uf",
        region_of("uf").alias("regiao"),
        "pm25_media",
        "pm10_media",
        "score_poluicao",
        _bands(F.col("score_poluicao"), QUALITY_BANDS, QUALITY_WORST).alias("classificacao"),
    )
    return out.orderBy("score_poluicao", "capital", "uf").limit(k)


def north_vs_south(mart: WeatherMart, as_of: dt.date = DEFAULT_AS_OF, days: int = 1825) -> DataFrame:
    """Yearly mean temperature and rain of the North and South regions side by side,
    with the temperature gap between them."""
    rows = mart.cleaned_historical_weather.filter(_between_days(F.col("time"), as_of, days)).withColumn(
        "regiao", region_of("uf")
    ).filter(F.col("regiao").isin("Norte", "Sul"))
    per = rows.groupBy("regiao", F.year("time").alias("ano")).agg(
        F.round(F.avg("temperature_2m_mean"), 2).alias("temp"),
        F.round(F.avg("precipitation_sum"), 2).alias("precip"),
    )

    def pick(region: str, col: str) -> Column:
        return F.max(F.when(F.col("regiao") == region, F.col(col)))

    wide = per.groupBy("ano").agg(
        pick("Sul", "temp").alias("temp_sul"),
        pick("Norte", "temp").alias("temp_norte"),
        pick("Sul", "precip").alias("precip_sul"),
        pick("Norte", "precip").alias("precip_norte"),
    )
    return wide.select(
        F.col("ano").cast("int"),
        "temp_sul",
        "temp_norte",
        F.round(F.col("temp_norte") - F.col("temp_sul"), 2).alias("diferenca_temperatura"),
        "precip_sul",
        "precip_norte",
    )


def forecast_accuracy(mart: WeatherMart, as_of: dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per place, the absolute error of the stored forecast of the maximum temperature
    against the observation of the same day over the last ``days`` days, with an accuracy band."""
    forecasts = mart.cleaned_daily_forecast.filter(_between_days(F.col("time"), as_of, days)).select(
        "capital", "uf", "time", F.col("temperature_2m_max").alias("f")
    )
    observed = mart.cleaned_historical_weather.select("capital", "uf", "time", F.col("temperature_2m_max").alias("o"))
    pairs = forecasts.join(observed, ["capital", "uf", "time"]).filter(F.col("f").isNotNull() & F.col("o").isNotNull())
    errors = pairs.withColumn("erro", F.abs(F.col("f") - F.col("o")))
    grouped = errors.groupBy("capital", "uf").agg(
        F.count(F.lit(1)).alias("qtd_previsoes"),
        F.avg("erro").alias("m"),
        F.min("erro").alias("lo"),
        F.max("erro").alias("hi"),
    )
    return grouped.select(
        "capital",
        "uf",
        F.col("qtd_previsoes").cast("bigint"),
        F.round("m", 2).alias("erro_medio"),
        F.round("lo", 2).alias("erro_minimo"),
        F.round("hi", 2).alias("erro_maximo"),
        _bands(F.col("m"), ACCURACY_BANDS, ACCURACY_WORST).alias("classificacao_acuracia"),
    )


def extreme_days(
    mart: WeatherMart, as_of: dt.date = DEFAULT_AS_OF, days: int = 365, preceding: int = 30
) -> DataFrame:
    """Days beyond a trailing mean +/- two sample deviations, counted per place and kind.

    Each place's window holds one row per day of the range, so it is bounded by the range.
    """
    rows = mart.cleaned_historical_weather.filter(_between_days(F.col("time"), as_of, days))
    frame = Window.partitionBy("capital", "uf").orderBy("time").rowsBetween(-preceding, 0)
    t = F.col("temperature_2m_mean")
    stats = rows.select(
        "capital", "uf", t.alias("t"), F.avg(t).over(frame).alias("m"), F.stddev_samp(t).over(frame).alias("s")
    ).filter(F.col("s").isNotNull())
    kind = (
        F.when(F.col("t") > F.col("m") + 2 * F.col("s"), HEAT)
        .when(F.col("t") < F.col("m") - 2 * F.col("s"), COLD)
        .otherwise(NORMAL)
    )
    events = stats.withColumn("tipo_evento", kind).filter(F.col("tipo_evento") != NORMAL)
    grouped = events.groupBy("capital", "uf", "tipo_evento").agg(
        F.count(F.lit(1)).alias("qtd_eventos"),
        F.round(F.avg("t"), 2).alias("temp_media_evento"),
        F.round(F.min("t"), 2).alias("temp_minima_evento"),
        F.round(F.max("t"), 2).alias("temp_maxima_evento"),
    )
    return grouped.select(
        "capital",
        "uf",
        region_of("uf").alias("regiao"),
        "tipo_evento",
        F.col("qtd_eventos").cast("bigint"),
        "temp_media_evento",
        "temp_minima_evento",
        "temp_maxima_evento",
    )


def seasonal_climate(mart: WeatherMart, ano: int = 2024) -> DataFrame:
    """Star query: one year's temperature and rain per place and southern season.

    Both star joins are total by construction: the place dimension and the calendar are
    built from the same cleaned observations as the fact, so every fact row finds its
    place and its date. The season is the calendar's rule applied to the fact's date,
    and the place name comes with the fact's own row, so neither dimension is rebuilt.
    Rows are reduced per (place, season) in one partially aggregated pass.
    """
    facts = mart.cleaned_historical_weather.filter(
        (F.col("time") >= F.lit(dt.date(ano, 1, 1))) & (F.col("time") < F.lit(dt.date(ano + 1, 1, 1)))
    )
    return facts.groupBy("capital", "uf", southern_season("time").alias("estacao")).agg(
        F.avg("temperature_2m_mean").alias("temp_media"),
        F.max("temperature_2m_mean").alias("temp_maxima"),
        F.min("temperature_2m_mean").alias("temp_minima"),
        F.sum("precipitation_sum").alias("precipitacao_total"),
    )


# Columns checked for being empty in a whole fetch of hourly air quality.
FETCH_CHECKED = [
    "elevation", "timezone", "european_aqi", "us_aqi", "pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide",
    "sulphur_dioxide", "ozone", "uv_index",
]


def fetch_null_columns(air: DataFrame) -> DataFrame:
    """Per fetch, the checked columns that hold no value at all, in one aggregate pass."""
    fetch = ["latitude", "longitude", "fetched_at"]
    counts = air.groupBy(*fetch).agg(
        F.count(F.lit(1)).alias("linhas"), *[F.count(c).alias(f"_n{i}") for i, c in enumerate(FETCH_CHECKED)]
    )
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(FETCH_CHECKED))
    long = counts.selectExpr(*fetch, "linhas", f"stack({len(FETCH_CHECKED)}, {stack}) as (coluna, _n)")
    return long.filter(F.col("_n") == 0).select(*fetch, "coluna", F.col("linhas").cast("bigint"))


def forecast_issue_history(mart: WeatherMart) -> DataFrame:
    """Every issued forecast with its lead time in days and its error against the observed
    maximum temperature of that day, where there is one. Later issues replace nothing."""
    issues = mart.forecasts.dropDuplicates(["latitude", "longitude", "time", "fetched_at"]).withColumn("_day", iso_date("time"))
    observed = mart.cleaned_historical_weather.select(
        "latitude", "longitude", F.col("time").alias("_day"), F.col("temperature_2m_max").alias("temperatura_max_observada")
    )
    return issues.join(observed, ["latitude", "longitude", "_day"], "left").select(
        "latitude",
        "longitude",
        "time",
        F.col("fetched_at").alias("emitida_em"),
        trim_spaces("uf").alias("uf"),
        trim_spaces("capital").alias("capital"),
        F.datediff("_day", F.to_date("fetched_at")).alias("antecedencia_dias"),
        F.col("temperature_2m_max").alias("temperatura_max_prevista"),
        F.col("temperature_2m_min").alias("temperatura_min_prevista"),
        F.col("precipitation_sum").alias("precipitacao_prevista"),
        "temperatura_max_observada",
        (F.col("temperature_2m_max") - F.col("temperatura_max_observada")).alias("erro"),
    )


def forecast_lead_accuracy(mart: WeatherMart) -> DataFrame:
    """How far maximum-temperature forecasts were off, by days of lead time."""
    errors = forecast_issue_history(mart).filter(F.col("erro").isNotNull() & F.col("antecedencia_dias").isNotNull())
    return errors.groupBy("antecedencia_dias").agg(
        F.count("*").alias("qtd_previsoes"),
        F.avg(F.abs("erro")).alias("erro_absoluto_medio"),
        F.avg("erro").alias("vies"),
        F.sqrt(F.avg(F.col("erro") * F.col("erro"))).alias("raiz_erro_quadratico"),
    )


def daily_air_and_weather(mart: WeatherMart) -> DataFrame:
    """Air quality per place and day beside that day's weather; hours are reduced before the join."""
    air = mart.fact_qualidade_ar.groupBy("sk_localidade", F.to_date("data_hora").alias("data")).agg(
        F.count("*").alias("horas"),
        F.avg("pm2_5").alias("pm2_5_medio"),
        F.avg("pm10").alias("pm10_medio"),
        F.avg("ozonio").alias("ozonio_medio"),
        F.max("aqi_eua").alias("aqi_eua_maximo"),
    )
    weather = mart.fact_clima_historico.select(
        "sk_localidade", "data", "temperatura_media", "precipitacao_total", "velocidade_vento_max"
    )
    return air.join(weather, ["sk_localidade", "data"], "left")
