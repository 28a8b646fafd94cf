"""One-row-per-key reductions.

All of them are aggregations, not windows: Spark aggregates partially before the
shuffle, so a key holding a large share of the rows is collapsed on the map side
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` for every key (rows tied there must be identical).

    ``max_by`` over a struct of the remaining columns keeps one partial candidate per key
    and map task, so the shuffle carries at most (keys x tasks) rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def latest_slice(df: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """All rows of each group whose ``order`` equals the group's greatest ``order``.

    The per-group maximum is a small partial aggregate; joining it back lets adaptive
    execution broadcast it when its measured size allows, or split a skewed group in a
    sort-merge join otherwise. Rows with a null group part never match and are dropped.
    """
    group = list(group)
    newest = df.groupBy(*group).agg(F.max(order).alias("_newest"))
    cond = [df[g] == newest[g] for g in group] + [df[order] == newest["_newest"]]
    return df.join(newest, cond, "left_semi")


def most_frequent(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Per key, the most frequent non-null ``value``; ties go to the smallest value.

    Strings compare by code point (Spark compares UTF-8 bytes). A key whose values are all
    null gets null. Values are counted first, so a key with very many of them takes no more
    memory than others.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, F.col(value).alias("_value")).agg(F.count(value).alias("_n"))
    return counted.groupBy(*keys).agg(F.min_by("_value", F.struct(-F.col("_n"), "_value")).alias(alias or value))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows under a total order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, for a look at a table; which rows is unspecified (no sort, so Spark
    stops reading once it has them)."""
    return df.limit(n)
