"""Append-only Structured Streaming refresh of cleaned tables.

Each refresh reads the bronze table as a file stream, applies the same transform the batch
path uses, and runs with ``availableNow``: it processes every file that arrived since the
last run and stops. The checkpoint records which files were consumed, so a rerun on the
same checkpoint adds nothing, and a run that dies mid-way resumes without duplicates
(the file sink commits batches through its own log).

This is only correct for append-only sources; a source whose files are rewritten (a slice
replacement, an upsert) must be refreshed in batch instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakemart.sinks import tables


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream needs a directory or a glob; a single file becomes a glob that
    matches exactly that file (its last character as a one-character class)."""
    fs, hpath = tables._jvm_fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _source(spark: SparkSession, path: str, schema: str | T.StructType, max_files: int | None) -> DataFrame:
    path = _stream_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def append_refresh(
    spark: SparkSession,
    source_path: str,
    schema: str | T.StructType,
    transform: Callable[[DataFrame], DataFrame],
    target_path: str,
    checkpoint_path: str,
    max_files: int | None = None,
) -> None:
    """Append the transformed new source rows to the target and stop when caught up."""
    stream = transform(_source(spark, source_path, schema, max_files))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", target_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def keyed_refresh(
    spark: SparkSession,
    source_path: str,
    schema: str | T.StructType,
    transform: Callable[[DataFrame], DataFrame],
    target_path: str,
    checkpoint_path: str,
    keys: Sequence[str],
    max_files: int | None = None,
) -> None:
    """Like :func:`append_refresh`, but each micro-batch inserts only keys the target does
    not hold yet, so a key arriving again (a reloaded record) is never stored twice.

    Deduplication happens against the stored table, not in streaming state, so no state
    grows with the number of keys.
    """
    keys = list(keys)

    def insert(batch: DataFrame, _batch_id: int) -> None:
        tables.insert_new(batch.sparkSession, target_path, batch.dropDuplicates(keys), keys)

    stream = transform(_source(spark, source_path, schema, max_files))
    query = (
        stream.writeStream.foreachBatch(insert)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
