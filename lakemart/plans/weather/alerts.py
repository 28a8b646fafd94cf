"""Episodes of critical air: when the mean of fine dust over the last day stayed above its limit.

The stored episodes follow the measurements. When a fetch revises hours that were known before,
episodes from there on are worked out again and may grow, shrink, split or merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.plans.weather import mart as m
from lakemart.plans.weather.job import MONTH
from lakemart.sinks import tables

PLACE = ["latitude", "longitude"]
DAY, HOUR = 24 * 3600, 3600
LIMIT = 15.0
#: The least values that make a mean over 24 hours.
LEAST_VALUES = 18


def _seconds(time: Column) -> Column:
    """Seconds since 1970 of a time without zone, whatever the session's zone."""
    return F.unix_date(F.to_date(time)) * F.lit(DAY).cast("long") + F.hour(time) * HOUR + F.minute(time) * 60 + F.second(time)


def episodes(air: DataFrame, limite: float = LIMIT, since: Column | None = None) -> DataFrame:
    """The longest runs of critical hours per place, of those hours for which ``since`` is true.

    A window holds one place's hours, of which there is one row each.
    """
    hours = air.filter(F.col("time").isNotNull()).withColumn("_at", _seconds(F.col("time")))
    in_time = Window.partitionBy(*PLACE).orderBy("_at")
    last_day = in_time.rangeBetween(1 - DAY, 0)
    means = hours.withColumn("_mean", F.when(F.count("pm2_5").over(last_day) >= LEAST_VALUES, F.avg("pm2_5").over(last_day)))
    critical = means.filter((F.round("_mean", 3) > limite) & (F.lit(True) if since is None else since))
    starts = F.coalesce(F.col("_at") - F.lag("_at").over(in_time) != HOUR, F.lit(True))
    runs = critical.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(in_time))
    return runs.groupBy(*PLACE, "_run").agg(
        F.min_by(F.struct("capital", "uf"), "_at").alias("_named"),
        F.min("time").alias("inicio"),
        F.max("time").alias("fim"),
        F.count(F.lit(1)).alias("horas"),
        F.max("_mean").alias("pico"),
    ).select(*PLACE, "_named.capital", "_named.uf", "inicio", "fim", "horas", "pico")


def load_alerts(spark: SparkSession, fetched: DataFrame, warehouse: str, limite: float = LIMIT) -> DataFrame:
    """Upsert fetched hours into the stored series and bring the stored episodes up to date.

    What is before the first revised hour of a place stays, unless an episode reaches up to it. A
    run that stops may be repeated with the same fetches.
    """
    series, path = f"{warehouse}/air_quality", f"{warehouse}/episodes"
    batch = m.latest_fetch(fetched)
    tables.upsert_partitioned(spark, series, batch, m.SERIES_KEY, MONTH, F.substring("time", 1, 7))
    revised = m.clean_air_quality(batch).filter(F.col("time").isNotNull()).groupBy(*PLACE).agg(F.min("time").alias("_from"))
    if not tables.exists_for_write(spark, path):
        tables.overwrite(episodes(m.clean_air_quality(tables.read(spark, series)), limite), path)
        return tables.read(spark, path)

    stored = tables.read(spark, path)
    reaches = (F.col("inicio") < F.col("_from")) & (F.col("fim") >= F.col("_from") - F.expr("INTERVAL 1 HOUR"))
    before = stored.join(revised, PLACE).filter(reaches).groupBy(*PLACE).agg(F.min("inicio").alias("_start"))
    bounds = revised.join(before, PLACE, "left").select(*PLACE, F.least("_from", "_start").alias("_from"))
    first = bounds.agg(F.date_format(F.min("_from") - F.expr("INTERVAL 1 DAY"), "yyyy-MM")).first()[0]
    recent = tables.read(spark, series).filter(F.col(MONTH) >= F.lit(first))
    hours = m.clean_air_quality(recent).join(bounds, PLACE).filter(F.col("time") > F.col("_from") - F.expr("INTERVAL 1 DAY"))
    again = episodes(hours, limite, since=F.col("time") >= F.col("_from"))
    kept = stored.join(bounds, PLACE, "left").filter(F.col("_from").isNull() | (F.col("inicio") < F.col("_from")))
    tables.rewrite(spark, kept.select(*stored.columns).unionByName(again), path)
    return tables.read(spark, path)
