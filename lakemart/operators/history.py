"""Records with history: validity periods of a key's content, and values as of a moment.

A period starts when a row brings new content and ends when the next one does. Both operators
order one key's rows in a window, which holds a row per load or moment of that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.operators.changes import version_log
from lakemart.sinks import tables

PERIOD = ["versao", "valido_de", "valido_ate", "atual"]


def validity_periods(rows: DataFrame, key: str, order: str, content: Sequence[str]) -> DataFrame:
    """One row per period in which a key's ``content`` stayed the same: the key, ``versao`` (from 1),
    the content, ``valido_de``, ``valido_ate`` (null while it holds) and ``atual``. A, A, B, A gives three."""
    log = version_log(rows.select(key, order, *content), key, order, content)
    along = Window.partitionBy(key).orderBy(order)
    until = F.lead(order).over(along)
    return log.select(
        key,
        F.row_number().over(along).alias("versao"),
        *content,
        F.col(order).alias("valido_de"),
        until.alias("valido_ate"),
        until.isNull().alias("atual"),
    )


def next_periods(stored: DataFrame, rows: DataFrame, key: str, order: str, content: Sequence[str]) -> DataFrame:
    """The periods that newer ``rows`` add to those ``stored``, and the open ones that they close.

    A key's open period is put in front of its newer rows and periods are worked out for that
    short sequence. Rows that are no newer were accounted for before, so loading them again
    changes nothing.
    """
    last = stored.filter("atual").select(key, F.col("valido_de").alias("_since"), F.col("versao").alias("_versao"), *content)
    fresh = rows.select(key, order, *content).join(last.select(key, "_since"), key, "left")
    fresh = fresh.filter(F.col("_since").isNull() | (F.col(order) > F.col("_since"))).drop("_since")
    ahead = last.join(fresh.select(key).distinct(), key, "left_semi").select(key, F.col("_since").alias(order), *content)
    periods = validity_periods(ahead.unionByName(fresh), key, order, content)
    numbered = periods.join(last.select(key, "_versao"), key, "left").withColumn(
        "versao", F.col("versao") + F.coalesce(F.col("_versao") - 1, F.lit(0))
    )
    same = F.col("atual") & F.col("_versao").isNotNull() & (F.col("versao") == F.col("_versao"))
    return numbered.filter(~same).select(*periods.columns)


def load_history(spark: SparkSession, path: str, rows: DataFrame, key: str, order: str, content: Sequence[str]) -> None:
    """Bring a stored history up to date: the open period of a key whose content changed is closed
    in the same change that adds the new one."""
    if tables.exists_for_write(spark, path):
        tables.upsert(spark, path, next_periods(tables.read(spark, path), rows, key, order, content), [key, "versao"])
    else:
        tables.overwrite(validity_periods(rows, key, order, content), path)


def as_of(rows: DataFrame, at: str, history: DataFrame, key: str, values: Sequence[str], since: str = "valido_de") -> DataFrame:
    """``rows`` with ``values`` of the last period of their key that began before ``at``, or of the key's
    first period if all began later; null for a key without history.

    Rows and periods are laid out in one order of time and each row looks back to the period before
    it, so no pairs are compared. ``rows`` must not have columns named like ``values``.
    """
    events = rows.select(key, F.col(at).alias("_at"), F.lit(0).alias("_kind"), F.struct(*rows.columns).alias("_row")).unionByName(
        history.select(key, F.col(since).alias("_at"), F.lit(1).alias("_kind"), F.struct(*values).alias("_held")), allowMissingColumns=True
    )
    in_time = Window.partitionBy(key).orderBy("_at", "_kind")
    before = F.last("_held", True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("_held", True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return events.withColumn("_held", F.coalesce(before, first)).filter(F.col("_kind") == 0).select("_row.*", "_held.*")
