"""Price forecasts from the trend of every vehicle, with a back-test on prices already known.

The logarithm of a price follows a line through the vehicle's earlier prices. Its slope is drawn
towards that of the whole market, the more so the fewer prices the vehicle has, and a vehicle with
a single price follows the market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.jobs import publish, read_dataset

#: How much the market's trend weighs in a vehicle's own: as much as 17 monthly prices.
MARKET_WEIGHT = 17 * (17**2 - 1) / 12


def price_forecast(prices: DataFrame, horizonte: int = 6, market_weight: float = MARKET_WEIGHT) -> DataFrame:
    """The price of every vehicle ``horizonte`` periods after the newest one, and after the period that
    lies as far back; for the latter ``valor_real`` is known.

    ``prices`` are rows of ``fact_preco_fipe``. A forecast rests on prices up to its base period alone.
    Each vehicle is summed up in one aggregate, so only sums are shuffled.
    """
    prices = prices.filter(F.col("valor_fipe") > 0)
    last = prices.agg(F.max("id_referencia")).first()[0] or 0
    base = F.explode(F.lit([last, last - horizonte]).cast("array<bigint>"))
    rows = prices.select("*", base.alias("id_referencia_base"))
    period, ahead = F.col("id_referencia"), F.col("id_referencia_base") + horizonte
    y, x = (F.when(period <= F.col("id_referencia_base"), c) for c in (F.log(F.col("valor_fipe").cast("double")), period.cast("double")))
    lines = rows.groupBy("sk_veiculo", "id_referencia_base").agg(
        F.max(F.when(period == F.col("id_referencia_base"), F.col("valor_fipe"))).alias("valor_base"),
        F.max(F.when(period == ahead, F.col("valor_fipe"))).alias("valor_real"),
        F.avg(y).alias("y"),
        F.avg(x).alias("x"),
        F.coalesce(F.regr_sxy(y, x), F.lit(0.0)).alias("sxy"),
        F.coalesce(F.regr_sxx(y, x), F.lit(0.0)).alias("sxx"),
    )
    market = lines.groupBy("id_referencia_base").agg(F.coalesce(F.try_divide(F.sum("sxy"), F.sum("sxx")), F.lit(0.0)).alias("market"))
    slope = (F.col("sxy") + market_weight * F.col("market")) / (F.col("sxx") + market_weight)
    started = lines.filter(F.col("valor_base").isNotNull()).join(F.broadcast(market), "id_referencia_base")  # two rows
    return started.select(
        "sk_veiculo",
        "id_referencia_base",
        ahead.alias("id_referencia_prevista"),
        "valor_base",
        F.exp(F.col("y") + slope * (ahead - F.col("x"))).alias("valor_previsto"),
        "valor_real",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per base period with known outcomes: their number, and the mean relative error of the forecasts
    beside that of prices taken as unchanged."""
    error = lambda guess: F.avg(F.abs(F.col(guess).cast("double") - F.col("valor_real").cast("double")) / F.col("valor_real").cast("double"))
    return forecasts.filter(F.col("valor_real").isNotNull()).groupBy("id_referencia_base").agg(
        F.count(F.lit(1)).alias("veiculos"), error("valor_previsto").alias("erro_previsto"), error("valor_base").alias("erro_sem_mudanca")
    )


def publish_forecasts(spark: SparkSession, prices: DataFrame, warehouse: str, horizonte: int = 6) -> DataFrame:
    """Write the forecasts as ``price_forecast`` and their errors as ``price_forecast_errors``."""
    publish(warehouse, "price_forecast", price_forecast(prices, horizonte))
    forecasts = read_dataset(spark, warehouse, "price_forecast")
    publish(warehouse, "price_forecast_errors", forecast_errors(forecasts))
    return forecasts
