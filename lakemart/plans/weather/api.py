"""Entry points of the weather domain: each takes a session and the folder holding the raw
``weather_daily``, ``forecasts`` and ``air_quality`` tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans.weather import queries as q
from lakemart.plans.weather.mart import WeatherMart
from lakemart.session import Tables


def mart(spark: SparkSession, root: str) -> WeatherMart:
    t = Tables(spark, root)
    return WeatherMart(t.weather_daily, t.forecasts, t.air_quality)


def historical_weather_upsert(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).historical_weather_upsert


def daily_forecast_upsert(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).daily_forecast_upsert


def air_quality_upsert(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).air_quality_upsert


def cleaned_historical_weather(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).cleaned_historical_weather


def cleaned_daily_forecast(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).cleaned_daily_forecast


def cleaned_air_quality(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).cleaned_air_quality


def dim_localidade(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_localidade


def dim_tempo_clima(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_tempo_clima


def fact_clima_historico(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).fact_clima_historico


def fact_previsao_tempo(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).fact_previsao_tempo


def fact_qualidade_ar(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).fact_qualidade_ar


def regional_temperature(spark: SparkSession, root: str) -> DataFrame:
    return q.regional_temperature(mart(spark, root))


def air_quality_rank(spark: SparkSession, root: str) -> DataFrame:
    return q.air_quality_rank(mart(spark, root))


def north_vs_south(spark: SparkSession, root: str) -> DataFrame:
    return q.north_vs_south(mart(spark, root))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return q.forecast_accuracy(mart(spark, root))


def extreme_days(spark: SparkSession, root: str) -> DataFrame:
    return q.extreme_days(mart(spark, root))


def seasonal_climate(spark: SparkSession, root: str) -> DataFrame:
    return q.seasonal_climate(mart(spark, root))


def fetch_null_columns(spark: SparkSession, root: str) -> DataFrame:
    return q.fetch_null_columns(mart(spark, root).air)


def forecast_issue_history(spark: SparkSession, root: str) -> DataFrame:
    return q.forecast_issue_history(mart(spark, root))


def forecast_lead_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return q.forecast_lead_accuracy(mart(spark, root))


def daily_air_and_weather(spark: SparkSession, root: str) -> DataFrame:
    return q.daily_air_and_weather(mart(spark, root))


def weather_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole weather job into a fresh warehouse folder; one row per written dataset."""
    from lakemart.plans.weather import job
    from lakemart.session import run_folder

    return job.run(spark, root, run_folder(spark, "weather_job"))


def cleaned_geocoding_localidades(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed geocoding answers into fresh tables; the cleaned places."""
    from pyspark.sql import functions as F

    from lakemart.plans.weather.localities import load_localities
    from lakemart.session import run_folder

    answers = Tables(spark, root).landed_responses.filter(F.col("endpoint") == "geocoding")
    return load_localities(spark, answers, run_folder(spark, "cleaned_geocoding_localidades"))


def air_quality_alerts(spark: SparkSession, root: str, limite: float = 15.0) -> DataFrame:
    """Load all fetches of air quality into new tables; the episodes of critical air."""
    from lakemart.plans.weather.alerts import load_alerts
    from lakemart.session import run_folder

    return load_alerts(spark, mart(spark, root).air, run_folder(spark, "air_quality_alerts"), limite)
