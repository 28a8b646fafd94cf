"""Incremental-load cursors: id and time marks, month work lists and resumable key batches.

Marks are typed scalars applied as literal filters, so they reach the Parquet scan as
pushed filters; the only values that come back to the driver are new marks and counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import iso_date
from lakemart.sinks.control import FAILED, RATE_LIMITED


def after_id_mark(df: DataFrame, col: str, mark: int | None) -> DataFrame:
    """Rows with ``col`` above the mark; no mark means 0."""
    return df.filter(F.col(col) > F.lit(0 if mark is None else mark))


def default_time_mark(as_of: dt.date, days: int = 30) -> dt.datetime:
    """Without a stored mark, a time cursor starts ``days`` before ``as_of`` at 00:00."""
    return dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())


def after_time_mark(df: DataFrame, ts: Column, mark: dt.datetime) -> DataFrame:
    """Rows whose parsed time is after the mark, plus rows whose time does not parse
    (those cannot be placed relative to the mark, so they are loaded and deduplicated by key)."""
    return df.filter(ts.isNull() | (ts > F.lit(mark).cast("timestamp_ntz")))


def month_work_list(
    entities: DataFrame, id_col: str, as_of: dt.date, mark: dt.date | None = None, months_back: int = 3
) -> DataFrame:
    """Every entity x every whole month from the mark's month through ``as_of``'s month.

    Months are generated per entity row with ``sequence``, so no join is needed; a mark
    after ``as_of`` yields no rows.
    """
    start = mark if mark is not None else _add_months(as_of, -months_back)
    first = dt.date(start.year, start.month, 1)
    last = dt.date(as_of.year, as_of.month, 1)
    ids = entities.select(F.col(id_col).alias("id_deputado")).filter(F.col("id_deputado").isNotNull()).distinct()
    if first > last:
        return ids.select("id_deputado", F.lit(0).alias("ano"), F.lit(0).alias("mes")).limit(0)
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    exploded = ids.select("id_deputado", F.explode(months).alias("_m"))
    return exploded.select(
        "id_deputado", F.year("_m").cast("int").alias("ano"), F.month("_m").cast("int").alias("mes")
    )


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(year, month, day)
        except ValueError:
            continue
    raise ValueError(d)


def next_key_batch(keys: DataFrame, key: str, mark: int | None, status: str | None, n: int = 5) -> DataFrame:
    """The next ``n`` distinct keys in numeric order, resuming from a stored mark.

    After a failure (``ERRO`` or ``RATE_LIMIT``) the batch restarts at the mark, otherwise it
    starts after it. Returns the batch keys (at most ``n`` rows, a bounded top-k).
    """
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    if mark is not None:
        resume = status in (FAILED, RATE_LIMITED)
        distinct = distinct.filter(F.col(key) >= mark if resume else F.col(key) > mark)
    return distinct.orderBy(key).limit(n)


def range_of_run(start: int, width: int, run: int) -> tuple[int, int]:
    """Inclusive key range loaded by backfill run ``run`` (1-based)."""
    lo = start + (run - 1) * width
    return lo, lo + width - 1


def reload_window(series: DataFrame, time_col: str, as_of: dt.date, back: int, ahead: int = 0) -> DataFrame:
    """The rows of a re-fetched trailing window: ``as_of - back`` through ``as_of + ahead``
    days, both ends included. Upserting this window every run absorbs late corrections."""
    day = iso_date(time_col, prefix=True)
    lo, hi = as_of - dt.timedelta(days=back), as_of + dt.timedelta(days=ahead)
    return series.filter((day >= F.lit(lo)) & (day <= F.lit(hi)))


def load_summary(history: DataFrame, batch: DataFrame, key: str) -> dict:
    """Rows inserted by a batch, versions stored and distinct keys, in one aggregate each."""
    inserted = batch.count()
    stored = history.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("k")).first()
    return {"inserted": inserted, "versions": stored["n"], "keys": stored["k"]}
