"""Write modes over Parquet table folders.

Parquet has no transactions, so every mode that rewrites rows it also reads (upsert,
slice replacement, column update) first writes its full result to a staging folder
next to the target, then replaces the target from the staging copy. A failure before
the replace leaves the target untouched; after one during the replace, the next change of
the table first finishes it from the staging copy. A change of some partitions is staged
with the list of those it replaces, so that one stopped halfway is finished likewise. A
staging copy is removed only after a successful replace, by the call that created it.
Publishing is not atomic across readers; one writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when the table folder holds committed data: a committed job leaves visible
    files or partition folders, while an uncommitted one leaves only ``_temporary``."""
    fs, hpath = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def exists_for_write(spark: SparkSession, path: str) -> bool:
    """``exists``, after finishing a replacement of the table that was stopped halfway.

    Every change of a table starts here. A finished staging copy that is still there holds the
    table's whole new content, or that of some partitions; once published it is marked and left
    in place.
    """
    for copy in _unpublished(spark, f"{path.rstrip('/')}_staged", "_SUCCESS"):
        overwrite(spark.read.parquet(copy), path)
        _mark_published(spark, copy)
    for change in _unpublished(spark, f"{path.rstrip('/')}_partitions", "rows/_SUCCESS"):
        _publish_partitions(spark, path, change)
        _mark_published(spark, change)
    return exists(spark, path)


def _unpublished(spark: SparkSession, folder: str, done: str) -> list[str]:
    """Staging copies in ``folder`` that were written whole but may not have been published."""
    fs, staged = _jvm_fs(spark, folder)
    copies = [s.getPath().toString() for s in fs.listStatus(staged)] if fs.exists(staged) else []
    is_there = lambda path: fs.exists(_jvm_fs(spark, path)[1])
    return [c for c in copies if is_there(f"{c}/{done}") and not is_there(f"{c}/_PUBLISHED")]


def _mark_published(spark: SparkSession, copy: str) -> None:
    fs, mark = _jvm_fs(spark, f"{copy}/_PUBLISHED")
    fs.create(mark).close()


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this module created in the same call."""
    fs, hpath = _jvm_fs(spark, path)
    fs.delete(hpath, True)


def read(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a table folder, merging schemas of files written before columns were added."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None and not exists(spark, path):
        return spark.createDataFrame([], schema)
    return reader.parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (), files: int | None = None) -> None:
    """Replace the table with ``df`` (a full snapshot). ``df`` must not read ``path``."""
    out = df if files is None else df.repartition(files)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _keep_columns(df, path, partition_by)


def _keep_columns(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Give a partitioned table without rows one file without rows, so that it can be read."""
    if partition_by and not exists(df.sparkSession, path):
        nowhere = "/".join(f"{c}=__HIVE_DEFAULT_PARTITION__" for c in partition_by)
        df.drop(*partition_by).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{nowhere}")


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite).

    Writing the same batch twice leaves one copy, which makes per-batch loads idempotent.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, part_col: str, values: Sequence[str]) -> None:
    """Make ``rows`` the whole content of the partitions ``values`` of text column ``part_col``.

    Partitions without new rows become empty; all others are neither read nor written. The rows
    are staged with the list of partitions before the table is touched, and ``exists_for_write``
    finishes a change that stopped while publishing. ``rows`` may read the table.
    """
    change = f"{path.rstrip('/')}_partitions/{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(part_col, T.StringType())])).coalesce(1).write.parquet(
        f"{change}/values"
    )
    rows.write.parquet(f"{change}/rows")
    _publish_partitions(spark, path, change)
    _remove_own(spark, change)


def _publish_partitions(spark: SparkSession, path: str, change: str) -> None:
    values, rows = (spark.read.parquet(f"{change}/{name}") for name in ("values", "rows"))
    part_col = values.columns[0]
    filled = {r[0] for r in rows.select(part_col).distinct().collect()}
    if filled:
        overwrite_partitions(rows, path, [part_col])
    folder_of = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for value in sorted({r[0] for r in values.collect()} - filled):
        folder = f"{path.rstrip('/')}/{folder_of(part_col, value)}"
        if exists(spark, folder):
            overwrite(rows.drop(part_col).limit(0), folder)
    _keep_columns(rows, path, [part_col])


def append(df: DataFrame, path: str) -> None:
    """Append rows, creating the table on first load. New columns are kept in new files. Without
    rows an existing table stays as it is."""
    if df.isEmpty() and exists(df.sparkSession, path):
        return
    df.write.mode("append").parquet(path)


def append_evolving(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append rows that may carry new columns; older files read those columns as null.

    Parquet folders have no table schema to alter, so new columns live in the new files
    and :func:`read` merges file schemas. An empty batch writes nothing.
    """
    if df.isEmpty():
        return
    df.write.mode("append").parquet(path)


def rewrite(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace a table with a result computed from that same table, through a staged copy
    from which ``exists_for_write`` finishes the replacement if it is stopped."""
    staging = f"{path.rstrip('/')}_staged/{uuid.uuid4().hex[:12]}"
    df.write.parquet(staging)
    overwrite(spark.read.parquet(staging), path)
    _remove_own(spark, staging)


def upsert(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str]) -> None:
    """Keyed merge: matched rows take every source value (nulls included), new keys are
    inserted, nothing is deleted. Source keys must be unique and non-null."""
    keys = list(keys)
    if not exists_for_write(spark, path):
        overwrite(source, path)
        return
    target = read(spark, path)
    kept = target.join(source.select(*keys), keys, "left_anti").select(*target.columns)
    rewrite(spark, kept.unionByName(source, allowMissingColumns=True), path)


def merge(
    spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str], choose: Callable[[DataFrame], DataFrame]
) -> None:
    """Keyed merge in which ``choose`` decides between stored and new rows of a key.

    ``choose`` reduces rows to one per key. If its choice doesn't depend on the order of the rows,
    the table doesn't depend on that of the loads, so an old answer that arrives late changes
    nothing. Stored rows of other keys stay.
    """
    if exists_for_write(spark, path):
        stored, new = read(spark, path), source.select(*keys).distinct()
        touched, kept = (stored.join(new, list(keys), how).select(*stored.columns) for how in ("left_semi", "left_anti"))
        rows = touched.unionByName(source, allowMissingColumns=True)
        rewrite(spark, kept.unionByName(choose(rows), allowMissingColumns=True), path)
    else:
        overwrite(choose(source), path)


def upsert_partitioned(
    spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str], part_col: str, part_value: Column
) -> None:
    """Keyed merge that rewrites only the partitions the source touches.

    The partition value is derived from the key (``part_value``, never null), so a key never moves
    between partitions and untouched partitions are neither read nor written. There are so few
    partitions, such as months, that the names of those touched are read by the driver.
    """
    keys = list(keys)
    merged = source.withColumn(part_col, part_value)
    touched = [r[0] for r in merged.select(part_col).distinct().collect()]
    if exists_for_write(spark, path):
        current = read(spark, path).filter(F.col(part_col).isin(touched))
        kept = current.join(merged.select(*keys), keys, "left_anti").select(*current.columns)
        merged = kept.unionByName(merged, allowMissingColumns=True)
    replace_partitions(spark, path, merged, part_col, touched)


def insert_new(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append only rows whose key is not stored yet; existing rows never change.

    The batch is first written to ``<path>_batches/<id>`` and appended from there, so the
    returned rows (read from that batch record) do not change once they are stored.
    """
    keys = list(keys)
    if not exists_for_write(spark, path):
        source.write.mode("append").parquet(path)
        return spark.read.parquet(path)
    fresh = source.join(read(spark, path).select(*keys), keys, "left_anti").select(*source.columns)
    staging = f"{path.rstrip('/')}_batches/{uuid.uuid4().hex[:12]}"
    fresh.write.mode("overwrite").parquet(staging)
    batch = spark.read.parquet(staging)
    append(batch, path)
    return batch


def replace_where(spark: SparkSession, path: str, source: DataFrame, predicate: Column) -> None:
    """Replace the slice of rows where ``predicate`` is true by ``source``.

    Rows where the predicate is false or null are kept; an empty source empties the slice.
    """
    if not exists_for_write(spark, path):
        overwrite(source, path)
        return
    target = read(spark, path)
    kept = target.filter(~F.coalesce(predicate, F.lit(False)))
    rewrite(spark, kept.unionByName(source, allowMissingColumns=True), path)


def update_where(spark: SparkSession, path: str, predicate: Column, values: dict[str, Column]) -> None:
    """Set columns on the rows where ``predicate`` is true."""
    exists_for_write(spark, path)
    target = read(spark, path)
    hit = F.coalesce(predicate, F.lit(False))
    cols = [F.when(hit, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in target.columns]
    rewrite(spark, target.select(*cols), path)


def materialize(
    df: DataFrame, path: str, cluster_by: Sequence[str], partition_by: Sequence[str] = (), files: int | None = None
) -> None:
    """Persist a derived table range-clustered and sorted on ``cluster_by``.

    Range partitioning samples the keys to cut balanced ranges, so a hot leading key (one
    large month) is split across tasks instead of landing in one, and each task writes
    few files per folder. Sorting within tasks keeps row-group statistics tight, so
    readers skip row groups by the clustering keys.
    """
    n = files or max(1, df.sparkSession.sparkContext.defaultParallelism)
    keys = [*partition_by, *[c for c in cluster_by if c not in partition_by]]
    writer = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _keep_columns(df, path, partition_by)
