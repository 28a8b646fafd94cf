"""Session helpers: table access by name and the shared work folder for jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``.

    Filters and projections applied later are pushed into this scan by Catalyst.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the raw tables in one folder: ``Tables(spark, root).expenses``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def table_path(warehouse: str, layer: str, domain: str, table: str, env: str = "prod") -> str:
    """Folder of a table named by layer, environment and domain:
    ``<warehouse>/<layer>_<env>/<domain>/<table>``."""
    return f"{warehouse.rstrip('/')}/{layer}_{env}/{domain}/{table}"


def scan(spark: SparkSession, warehouse: str, layer: str, domain: str, table: str, env: str = "prod") -> DataFrame:
    """Read a table by its environment-qualified name (files merged across added columns)."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(warehouse, layer, domain, table, env))


def seed_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small literal lookup table (such as a list of places) with a declared schema.

    Seeds are tiny by construction, so joins against them may broadcast them.
    """
    return spark.createDataFrame(rows, schema)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and stage rewrites there, because a machine-local temporary folder is
    not visible to every executor. Only when the session has no checkpoint folder at all (a
    local session in tests) is one set, under the session's warehouse directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    if not root:
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/lakemart/{name}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``rows`` computed once and kept as a compressed table under the shared checkpoint root, of
    which later reads take only the columns they use."""
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
