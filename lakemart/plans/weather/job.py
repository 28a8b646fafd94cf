"""The nightly weather job: keyed upserts of the three fetched series, typed silver tables,
then the place dimension, calendar and three facts.

Bronze series are partitioned by month of their time key, so an upsert rewrites only the
months a fetch touches. Each load records its last run, last date and row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import iso_date, iso_timestamp
from lakemart.operators.quality import conform, require_non_empty
from lakemart.plans.jobs import publish, read_dataset, report, require_unique_keys
from lakemart.plans.weather import mart as m
from lakemart.sinks import control, tables
from lakemart.session import Tables

DATASETS = [
    "historical_weather_upsert", "daily_forecast_upsert", "air_quality_upsert", "cleaned_historical_weather",
    "cleaned_daily_forecast", "cleaned_air_quality", "dim_localidade", "dim_tempo_clima", "fact_clima_historico",
    "fact_previsao_tempo", "fact_qualidade_ar",
]
# Key column of each published dimension, checked for duplicates before the run ends.
DIMENSION_KEYS = {
    "dim_localidade": "sk_localidade",
    "dim_tempo_clima": "sk_data",
}
MONTH = "mes_particao"


def load_series(spark: SparkSession, fetched: DataFrame, path: str, state: str, process: str, allow_empty: bool = False) -> None:
    """Upsert one fetched series on (latitude, longitude, time) and record the load. Fails without rows
    unless ``allow_empty``."""
    batch = m.latest_fetch(fetched if allow_empty else require_non_empty(fetched, process))
    tables.upsert_partitioned(spark, path, batch, m.SERIES_KEY, MONTH, F.substring("time", 1, 7))
    stored = tables.read(spark, path)
    parsed = F.coalesce(iso_timestamp("time", with_seconds=False), iso_date("time").cast("timestamp_ntz"))
    summary = stored.agg(F.max(parsed).alias("t"), F.count(F.lit(1)).alias("n")).first()
    control.write_state(spark, state, process, mark_time=summary["t"], row_count=summary["n"])


def bronze(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return read_dataset(spark, warehouse, name).drop(MONTH)


def run(spark: SparkSession, root: str, warehouse: str, allow_empty: bool = False) -> DataFrame:
    raw = Tables(spark, root)
    w, state = warehouse, f"{warehouse}/controle"
    load_series(spark, conform(raw.weather_daily, m.OBSERVATION_SCHEMA), f"{w}/historical_weather_upsert", state, "historical_weather", allow_empty)
    load_series(spark, conform(raw.forecasts, m.FORECAST_SCHEMA), f"{w}/daily_forecast_upsert", state, "daily_forecast", allow_empty)
    load_series(spark, conform(raw.air_quality, m.AIR_SCHEMA), f"{w}/air_quality_upsert", state, "air_quality", allow_empty)

    publish(w, "cleaned_historical_weather", m.clean_observations(bronze(spark, w, "historical_weather_upsert")))
    publish(w, "cleaned_daily_forecast", m.clean_forecasts(bronze(spark, w, "daily_forecast_upsert")))
    publish(w, "cleaned_air_quality", m.clean_air_quality(bronze(spark, w, "air_quality_upsert")))
    obs = read_dataset(spark, w, "cleaned_historical_weather")
    fc = read_dataset(spark, w, "cleaned_daily_forecast")
    air = read_dataset(spark, w, "cleaned_air_quality")
    publish(w, "dim_localidade", m.dim_localidade(obs, fc, air))
    publish(w, "dim_tempo_clima", m.dim_tempo_clima(obs, fc, air))
    publish(w, "fact_clima_historico", m.fact_clima_historico(obs))
    publish(w, "fact_previsao_tempo", m.fact_previsao_tempo(fc))
    publish(w, "fact_qualidade_ar", m.fact_qualidade_ar(air), cluster_by=["sk_data", "sk_localidade", "data_hora"])
    require_unique_keys(spark, w, DIMENSION_KEYS)
    return report(spark, w, DATASETS)
