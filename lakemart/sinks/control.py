"""The long control table: one row per load process with its mark, status and counts.

Id marks, time marks and resumable statuses all fit its rows. A process row is only ever replaced as a
whole, and only after the data it describes has been committed, so a crash between the
two leaves the old mark and the next run repeats an idempotent load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakemart.sinks import tables

STATE_SCHEMA = (
    "process STRING, mark_id BIGINT, mark_time TIMESTAMP_NTZ, status STRING, row_count BIGINT, run_at TIMESTAMP"
)

SUCCESS = "SUCESSO"
FAILED = "ERRO"
RATE_LIMITED = "RATE_LIMIT"
NO_DATA = "SEM_DADOS"
IN_PROGRESS = "EM_ANDAMENTO"
DONE = "CONCLUIDO"


def read_state(spark: SparkSession, path: str, process: str) -> dict | None:
    """The stored row of one process as a dict, or None (one small row reaches the driver)."""
    if not tables.exists(spark, path):
        return None
    row = tables.read(spark, path).filter(F.col("process") == process).first()
    return None if row is None else row.asDict()


def write_state(
    spark: SparkSession,
    path: str,
    process: str,
    *,
    mark_id: int | None = None,
    mark_time: dt.datetime | None = None,
    status: str = SUCCESS,
    row_count: int | None = None,
) -> None:
    """Replace only this process's row.

    The table is partitioned by process and written with dynamic partition overwrite, so
    one small write replaces exactly one process's row and touches no other.
    """
    row = spark.createDataFrame(
        [(process, mark_id, mark_time, status, row_count)],
        "process STRING, mark_id BIGINT, mark_time TIMESTAMP_NTZ, status STRING, row_count BIGINT",
    ).withColumn("run_at", F.current_timestamp())
    (
        row.coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("process")
        .parquet(path)
    )


def write_states(spark: SparkSession, path: str, rows: list[dict]) -> None:
    """Replace several processes' rows in one write (each process is its own partition)."""
    if not rows:
        return
    frame = spark.createDataFrame(
        [(r["process"], r.get("mark_id"), r.get("mark_time"), r.get("status", SUCCESS), r.get("row_count")) for r in rows],
        "process STRING, mark_id BIGINT, mark_time TIMESTAMP_NTZ, status STRING, row_count BIGINT",
    ).withColumn("run_at", F.current_timestamp())
    (
        frame.repartition(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("process")
        .parquet(path)
    )


def read_all(spark: SparkSession, path: str):
    """The whole control table in its declared column order."""
    return tables.read(spark, path).select("process", "mark_id", "mark_time", "status", "row_count", "run_at")
