"""Shaping API payloads into rows, as native expressions over a table of payloads.

Payloads arrive as a table of ``(request keys, status, body STRING)``; everything here is
``from_json`` plus array and struct expressions, so decoding runs in the JVM on executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unwrap_records(
    df: DataFrame, body: str, schema: str, path: str | None, rename: Mapping[str, str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per record of an envelope (``{"dados": [...]}``, ``{"results": [...]}``) or of
    a bare array (``path=None``). ``schema`` lists the record's fields in DDL; fields missing from a record
    read null. ``rename`` maps record fields to output names; ``keep`` carries request keys."""
    record_type = T.DataType.fromDDL(schema)
    array_type = T.ArrayType(record_type)
    parsed = (
        F.from_json(F.col(body), array_type)
        if path is None
        else F.from_json(F.col(body), T.StructType([T.StructField(path, array_type)]))[path]
    )
    exploded = df.select(*keep, F.explode(parsed).alias("_r"))
    names = [f.name for f in record_type.fields]
    rename = rename or {}
    return exploded.select(*keep, *[F.col(f"_r.{n}").alias(rename.get(n, n)) for n in names])


def zip_series(
    df: DataFrame, block: str, index: str, measures: Sequence[str], header: Sequence[str] = ()
) -> DataFrame:
    """Parallel arrays to one row per ``index`` element, repeating the header columns.

    ``block`` is a struct column holding the arrays; a measure missing from the block (or
    null) gives nulls. Positions come from ``posexplode`` and each measure is read with
    ``get``, so one absent array never nulls the others (unlike ``arrays_zip``).
    """
    fields = set(df.schema[block].dataType.fieldNames())
    exploded = df.select(*header, F.col(block).alias("_b"), F.posexplode(F.col(f"{block}.{index}")).alias("_pos", index))
    cols = []
    for m in measures:
        if m in fields:
            cols.append(F.get(F.col(f"_b.{m}"), F.col("_pos")).alias(m))
        else:
            cols.append(F.lit(None).alias(m))
    return exploded.select(*header, index, *cols)


def first_match(df: DataFrame, results: str) -> DataFrame:
    """Keep the first hit of a search result array; requests without a hit are dropped."""
    return df.withColumn("_hit", F.get(F.col(results), 0)).filter(F.col("_hit").isNotNull())


def nested_to_json(df: DataFrame) -> DataFrame:
    """Struct, array and map columns become JSON text; ``-`` in top-level names becomes ``_``."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        out.append(c.alias(f.name.replace("-", "_")))
    return df.select(*out)


def all_null_columns(df: DataFrame) -> list[str]:
    """Names of the columns with no value in ``df`` (one aggregate; only counts reach the driver)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"_{i}"] == 0]


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """Remove columns that hold no value in this batch. The schema then varies by batch,
    so conform to the target schema before merging."""
    return df.drop(*all_null_columns(df))


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text, keeping nulls and column order."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Missing values of the given columns become their defaults (amounts and codes to 0)."""
    return df.fillna(dict(defaults))


def stamp(df: DataFrame, name: str, at: dt.datetime | None = None) -> DataFrame:
    """One ingestion or processing time for the whole batch (``at`` or the query time)."""
    value: Column = F.current_timestamp() if at is None else F.lit(at)
    return df.withColumn(name, value)
