"""Small column helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakemart import session
from lakemart.session import checkpoint_root

#: A word is a run of characters other than ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_or_empty(text: str | Column) -> Column:
    """The text as a string, null as empty."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """The words of a text as an array; empty for a text without words."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def content_hash(text: Column) -> Column:
    """Tells apart documents that share an id, or have none."""
    return F.xxhash64(text_or_empty(text))


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the session's shared checkpoint folder, so that lost
    executors lose nothing."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """``stored``, as a compressed table of which later reads take only the columns they use."""
    return session.written(rows, "corpus")


def add_columns(
    rows: DataFrame, fields: list[StructField], compute: Callable[[pa.RecordBatch], list], drop: Sequence[str] = ()
) -> DataFrame:
    """Add columns computed in Python from Arrow batches; a column of the same name is replaced.

    ``compute`` gets a batch of all columns of ``rows`` and returns one array per field. Columns
    named in ``drop`` are read but not handed back.
    """
    new = {name.lower() for name in (*(f.name for f in fields), *drop)}
    kept = [i for i, f in enumerate(rows.schema.fields) if f.name.lower() not in new]

    def run(batches):
        for batch in batches:
            made = compute(batch)
            names = [batch.schema.names[i] for i in kept] + [f.name for f in fields]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *made], names=names)

    return rows.mapInArrow(run, StructType([*(rows.schema.fields[i] for i in kept), *fields]))
