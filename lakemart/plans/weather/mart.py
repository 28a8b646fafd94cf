"""Weather mart: keyed upserts of fetched series, typed silver tables, a place dimension
shared by all facts, an extended calendar and daily/hourly facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import (
    calendar_columns,
    date_key,
    iso_date,
    iso_timestamp,
    join_zone,
    region_of,
    split_zone,
    surrogate_key,
    trim_spaces,
)
from lakemart.operators.dedupe import latest_per_key
from lakemart.operators.quality import conform

DAILY_MEASURES = [
    "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "precipitation_sum", "wind_speed_10m_max",
]
AIR_MEASURES = ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone", "uv_index"]
SERIES_KEY = ["latitude", "longitude", "time"]

OBSERVATION_SCHEMA = (
    "uf STRING, capital STRING, latitude DOUBLE, longitude DOUBLE, elevation DOUBLE, timezone STRING, time STRING, "
    "weather_code BIGINT, temperature_2m_max DOUBLE, temperature_2m_min DOUBLE, temperature_2m_mean DOUBLE, "
    "precipitation_sum DOUBLE, wind_speed_10m_max DOUBLE, fetched_at TIMESTAMP_NTZ"
)
FORECAST_SCHEMA = (
    "latitude DOUBLE, longitude DOUBLE, elevation DOUBLE, timezone STRING, generationtime_ms DOUBLE, "
    "utc_offset_seconds BIGINT, timezone_abbreviation STRING, time STRING, weather_code BIGINT, "
    "temperature_2m_max DOUBLE, temperature_2m_min DOUBLE, temperature_2m_mean DOUBLE, precipitation_sum DOUBLE, "
    "wind_speed_10m_max DOUBLE, sunrise STRING, sunset STRING, uf STRING, capital STRING, fetched_at TIMESTAMP_NTZ"
)
AIR_SCHEMA = (
    "uf STRING, capital STRING, latitude DOUBLE, longitude DOUBLE, elevation DOUBLE, timezone STRING, time STRING, "
    "european_aqi BIGINT, us_aqi BIGINT, pm10 DOUBLE, pm2_5 DOUBLE, carbon_monoxide DOUBLE, nitrogen_dioxide DOUBLE, "
    "sulphur_dioxide DOUBLE, ozone DOUBLE, uv_index DOUBLE, fetched_at TIMESTAMP_NTZ"
)


def latest_fetch(series: DataFrame) -> DataFrame:
    """Result of upserting every fetch in fetch order: one row per (place, time), all values
    (nulls included) from the newest fetch. Rows with a null key are rejected."""
    keyed = series.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("time").isNotNull())
    return latest_per_key(keyed, SERIES_KEY, "fetched_at")


def _zone_cols():
    first, rest = split_zone("timezone")
    return [first.alias("timezone_continente"), rest.alias("timezone_estado")]


def clean_observations(upserted: DataFrame) -> DataFrame:
    return upserted.select(
        trim_spaces("uf").alias("uf"),
        trim_spaces("capital").alias("capital"),
        "latitude",
        "longitude",
        "elevation",
        *_zone_cols(),
        iso_date("time").alias("time"),
        F.col("weather_code").cast("int").alias("weather_code"),
        *DAILY_MEASURES,
    )


def clean_forecasts(upserted: DataFrame) -> DataFrame:
    return upserted.select(
        trim_spaces("uf").alias("uf"),
        trim_spaces("capital").alias("capital"),
        "latitude",
        "longitude",
        "elevation",
        *_zone_cols(),
        "utc_offset_seconds",
        iso_date("time").alias("time"),
        F.col("weather_code").cast("string").alias("weather_code"),
        *DAILY_MEASURES,
        iso_timestamp("sunrise", with_seconds=False).alias("sunrise"),
        iso_timestamp("sunset", with_seconds=False).alias("sunset"),
    )


def clean_air_quality(upserted: DataFrame) -> DataFrame:
    return upserted.select(
        trim_spaces("uf").alias("uf"),
        trim_spaces("capital").alias("capital"),
        "latitude",
        "longitude",
        "elevation",
        *_zone_cols(),
        iso_timestamp("time", with_seconds=False).alias("time"),
        F.col("european_aqi").cast("int").alias("european_aqi"),
        F.col("us_aqi").cast("int").alias("us_aqi"),
        *AIR_MEASURES,
    )


def place_key(capital: str = "capital", uf: str = "uf"):
    """One place key for every weather fact: hash of (capital, uf), nulls as empty text."""
    return surrogate_key(capital, uf)


def dim_localidade(observations: DataFrame, forecasts: DataFrame, air: DataFrame) -> DataFrame:
    """One row per (capital, uf) seen in any cleaned series, with its most frequent
    coordinates (observations first), elevation and rejoined time zone."""
    cols = ["capital", "uf", "latitude", "longitude", "elevation", "timezone_continente", "timezone_estado"]
    tagged = (
        observations.select(*cols, F.lit(0).alias("_src"))
        .unionByName(forecasts.select(*cols, F.lit(1).alias("_src")))
        .unionByName(air.select(*cols, F.lit(1).alias("_src")))
    )
    pair = F.struct("latitude", "longitude")
    places = tagged.groupBy("capital", "uf").agg(
        F.mode(F.when(F.col("_src") == 0, pair), True).alias("_obs_pair"),
        F.mode(F.when(F.col("_src") == 1, pair), True).alias("_other_pair"),
        F.mode("elevation", True).alias("elevation"),
        F.mode(join_zone("timezone_continente", "timezone_estado"), True).alias("timezone"),
    )
    best = F.coalesce("_obs_pair", "_other_pair")
    return places.select(
        place_key().alias("sk_localidade"),
        "capital",
        "uf",
        region_of("uf").alias("regiao"),
        best["latitude"].alias("latitude"),
        best["longitude"].alias("longitude"),
        "elevation",
        "timezone",
    )


def dim_tempo_clima(observations: DataFrame, forecasts: DataFrame, air: DataFrame) -> DataFrame:
    """Extended calendar of every date in the three series (not a dense range)."""
    days = (
        observations.select(F.col("time").alias("d"))
        .unionByName(forecasts.select(F.col("time").alias("d")))
        .unionByName(air.select(F.to_date("time").alias("d")))
        .filter(F.col("d").isNotNull())
        .distinct()
    )
    return days.select(*calendar_columns("d", extended=True))


def _daily_fact(cleaned: DataFrame, code_type: str) -> DataFrame:
    return cleaned.filter(F.col("time").isNotNull()).select(
        place_key().alias("sk_localidade"),
        date_key("time").alias("sk_data"),
        F.col("time").alias("data"),
        F.col("temperature_2m_max").alias("temperatura_max"),
        F.col("temperature_2m_min").alias("temperatura_min"),
        F.col("temperature_2m_mean").alias("temperatura_media"),
        F.col("precipitation_sum").alias("precipitacao_total"),
        F.col("wind_speed_10m_max").alias("velocidade_vento_max"),
        F.col("weather_code").cast(code_type).alias("codigo_clima"),
    )


def fact_clima_historico(observations: DataFrame) -> DataFrame:
    return _daily_fact(observations, "int")


def fact_previsao_tempo(forecasts: DataFrame) -> DataFrame:
    return _daily_fact(forecasts, "string")


def fact_qualidade_ar(air: DataFrame) -> DataFrame:
    return air.filter(F.col("time").isNotNull()).select(
        place_key().alias("sk_localidade"),
        date_key("time").alias("sk_data"),
        F.col("time").alias("data_hora"),
        F.hour("time").alias("hora"),
        "pm10",
        "pm2_5",
        F.col("carbon_monoxide").alias("monoxido_carbono"),
        F.col("nitrogen_dioxide").alias("dioxido_nitrogenio"),
        F.col("sulphur_dioxide").alias("dioxido_enxofre"),
        F.col("ozone").alias("ozonio"),
        F.col("uv_index").alias("indice_uv"),
        F.col("european_aqi").alias("aqi_europeu"),
        F.col("us_aqi").alias("aqi_eua"),
    )


class WeatherMart:
    def __init__(self, observations: DataFrame, forecasts: DataFrame, air: DataFrame):
        self.observations = conform(observations, OBSERVATION_SCHEMA)
        self.forecasts = conform(forecasts, FORECAST_SCHEMA)
        self.air = conform(air, AIR_SCHEMA)

    @property
    def historical_weather_upsert(self) -> DataFrame:
        return latest_fetch(self.observations)

    @property
    def daily_forecast_upsert(self) -> DataFrame:
        return latest_fetch(self.forecasts)

    @property
    def air_quality_upsert(self) -> DataFrame:
        return latest_fetch(self.air)

    @property
    def cleaned_historical_weather(self) -> DataFrame:
        return clean_observations(self.historical_weather_upsert)

    @property
    def cleaned_daily_forecast(self) -> DataFrame:
        return clean_forecasts(self.daily_forecast_upsert)

    @property
    def cleaned_air_quality(self) -> DataFrame:
        return clean_air_quality(self.air_quality_upsert)

    @property
    def dim_localidade(self) -> DataFrame:
        return dim_localidade(self.cleaned_historical_weather, self.cleaned_daily_forecast, self.cleaned_air_quality)

    @property
    def dim_tempo_clima(self) -> DataFrame:
        return dim_tempo_clima(self.cleaned_historical_weather, self.cleaned_daily_forecast, self.cleaned_air_quality)

    @property
    def fact_clima_historico(self) -> DataFrame:
        return fact_clima_historico(self.cleaned_historical_weather)

    @property
    def fact_previsao_tempo(self) -> DataFrame:
        return fact_previsao_tempo(self.cleaned_daily_forecast)

    @property
    def fact_qualidade_ar(self) -> DataFrame:
        return fact_qualidade_ar(self.cleaned_air_quality)
