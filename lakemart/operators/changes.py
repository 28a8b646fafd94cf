"""Change capture: a version log of snapshots, and the current view of that log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.hashing import row_fingerprint
from lakemart.operators.dedupe import latest_per_key


def version_log(
    rows: DataFrame,
    key: str,
    order: str,
    content: Sequence[str],
    hash_col: str = "hash_registro",
    tiebreak: Sequence = (),
) -> DataFrame:
    """Rows that start a new version of their key: the key's first row, or a row whose
    content differs from the key's previous row (by ``order``). A, A, B, A gives three
    versions. Exact repeated rows count once.

    The window is partitioned by key; a key has one row per load, so a partition is
    bounded by the number of loads rather than by the data volume.
    """
    content = list(content)
    hashed = rows.distinct().withColumn(hash_col, row_fingerprint(*content))
    prev = F.lag(hash_col).over(Window.partitionBy(key).orderBy(order, *tiebreak))
    marked = hashed.withColumn("_prev", prev)
    return marked.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(hash_col))).drop("_prev")


def changed_rows(
    snapshot: DataFrame,
    history: DataFrame | None,
    key: str,
    order: str,
    content: Sequence[str],
    hash_col: str = "hash_registro",
) -> DataFrame:
    """The rows of a new snapshot to append to a stored version log.

    Each key's latest stored version is placed in front of the snapshot's newer rows and
    the version rule is applied to that short sequence; only versions coming from the
    snapshot are returned. Snapshot rows not newer than the key's stored version were
    already accounted for (a repeated load), and keys absent from the snapshot are left
    alone, so applying the same snapshot twice appends nothing.
    """
    if history is None:
        return version_log(snapshot, key, order, content, hash_col)
    latest = latest_per_key(history, [key], order).select(*snapshot.columns).withColumn("_stored", F.lit(True))
    stored_at = latest.select(F.col(key), F.col(order).alias("_stored_at"))
    fresh = (
        snapshot.join(stored_at, key, "left")
        .filter(F.col("_stored_at").isNull() | (F.col(order) > F.col("_stored_at")))
        .drop("_stored_at")
        .withColumn("_stored", F.lit(False))
    )
    both = version_log(latest.unionByName(fresh), key, order, content, hash_col, tiebreak=[F.desc("_stored")])
    return both.filter(~F.col("_stored")).drop("_stored").select(*snapshot.columns, hash_col)


def current_view(log: DataFrame, keys: Sequence[str], order: str, drop: Sequence[str] = ("hash_registro",)) -> DataFrame:
    """Latest version per key, without bookkeeping columns."""
    return latest_per_key(log, keys, order).drop(*drop)
