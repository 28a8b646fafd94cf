"""Shared pieces of the domain jobs: publishing datasets and reporting what they hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakemart.sinks import tables

REPORT_SCHEMA = "dataset STRING, row_count BIGINT"


def publish(
    warehouse: str, name: str, df: DataFrame, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()
) -> str:
    """Overwrite dataset ``name`` under the warehouse folder with a full snapshot, optionally
    range-clustered on ``cluster_by`` (large facts) and partitioned into folders."""
    path = f"{warehouse}/{name}"
    if cluster_by:
        tables.materialize(df, path, cluster_by, partition_by)
    else:
        tables.overwrite(df, path, partition_by)
    return path


def read_dataset(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return tables.read(spark, f"{warehouse}/{name}")


def report(spark: SparkSession, warehouse: str, names: Sequence[str]) -> DataFrame:
    """One row per dataset with the rows it holds now (one count per dataset)."""
    rows = [(n, read_dataset(spark, warehouse, n).count()) for n in names]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def require_unique_keys(spark: SparkSession, warehouse: str, keys: dict[str, str]) -> None:
    """Fail the run when a published dimension holds a key value more than once.

    One small aggregate per dimension; only the offending counts reach the driver.
    """
    from pyspark.sql import functions as F

    bad = []
    for name, key in keys.items():
        dup = read_dataset(spark, warehouse, name).groupBy(key).count().filter(F.col("count") > 1).count()
        if dup:
            bad.append((name, key, dup))
    if bad:
        raise ValueError(f"duplicated dimension keys: {bad}")
