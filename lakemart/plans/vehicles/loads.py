"""Resumable bronze loads of the vehicle domain: model-year batches and brand-range backfill.

Both keep their cursor in the long control table; data is committed before the cursor, and
every append is keyed, so a run repeated after a crash adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.incremental import next_key_batch, range_of_run
from lakemart.session import checkpoint_root
from lakemart.sinks import control, tables

MODEL_YEARS = "anos"
BACKFILL = "modelos_backfill"


def brand_models(prices: DataFrame) -> DataFrame:
    return prices.select("id_marca", "id_modelo").filter(F.col("id_marca").isNotNull()).distinct()


def model_year_batch(
    prices: DataFrame, mark: int | None = None, status: str | None = None, n: int = 5
) -> DataFrame:
    """Distinct (brand, model) pairs of the next batch of ``n`` brands after the cursor."""
    brands = next_key_batch(prices, "id_marca", mark, status, n)
    return brand_models(prices).join(brands, "id_marca", "left_semi")


def run_model_year_batch(
    spark: SparkSession, prices: DataFrame, state_path: str, n: int = 5, store: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """One resumable step: read the cursor, take the next batch, ``store`` it, record the outcome.

    Success stores the batch's last brand; an empty batch stores ``SEM_DADOS``. If ``store``
    fails, the failure status is kept with the batch's first brand, where the next run resumes.
    """
    state = control.read_state(spark, state_path, MODEL_YEARS) or {}
    brands = next_key_batch(prices, "id_marca", state.get("mark_id"), state.get("status"), n)
    edge = brands.agg(F.min("id_marca").alias("lo"), F.max("id_marca").alias("hi"), F.count(F.lit(1)).alias("k")).first()
    batch = brand_models(prices).join(brands, "id_marca", "left_semi")
    if edge["k"] == 0:
        control.write_state(spark, state_path, MODEL_YEARS, mark_id=state.get("mark_id"), status=control.NO_DATA, row_count=0)
    else:
        try:
            if store is not None:
                store(batch)
        except Exception:
            control.write_state(spark, state_path, MODEL_YEARS, mark_id=edge["lo"], status=control.FAILED, row_count=0)
            raise
        control.write_state(spark, state_path, MODEL_YEARS, mark_id=edge["hi"], status=control.SUCCESS, row_count=edge["k"])
    return batch


def run_brand_backfill(
    spark: SparkSession,
    prices: DataFrame,
    target: str,
    state_path: str,
    start: int | None = None,
    width: int = 5,
    max_runs: int | None = None,
) -> str:
    """Backfill models over consecutive brand-id ranges, one committed run per range.

    Run ``r`` loads brands in ``[start + (r-1)*width, start + r*width - 1]`` into its own
    ``run=r`` partition (a dynamic overwrite, so repeating a run after a crash rewrites the
    same rows instead of adding them), then stores the next mark (range end + 1) with ``EM_ANDAMENTO``, or
    ``CONCLUIDO`` once the mark passes the largest brand. Ranges holding no brand need no
    job: the run numbers that hold brands are read once (one small integer per non-empty
    range, bounded by the brand catalogue) and the mark steps between them. The distinct
    (brand, model) pairs are checkpointed once, so each run filters that small table instead
    of rescanning the prices. ``max_runs`` stops early, which is how resumption is
    exercised. Returns the final status.
    """
    checkpoint_root(spark)
    pairs = brand_models(prices).checkpoint()
    state = control.read_state(spark, state_path, BACKFILL)
    if state is not None and state["status"] == control.DONE:
        return control.DONE
    origin = start
    if origin is None:
        origin = pairs.agg(F.min("id_marca")).first()[0]
    if origin is None:
        control.write_state(spark, state_path, BACKFILL, status=control.DONE, row_count=0)
        return control.DONE
    mark = origin if state is None else state["mark_id"]
    run_of = (F.floor((F.col("id_marca") - F.lit(origin)) / F.lit(width)) + 1).cast("bigint")
    pending = sorted(
        r[0]
        for r in pairs.filter(F.col("id_marca") >= F.lit(mark)).select(run_of.alias("run")).distinct().collect()
    )
    for i, run in enumerate(pending):
        lo, hi = range_of_run(origin, width, run)
        batch = pairs.filter(F.col("id_marca").between(lo, hi)).withColumn("run", F.lit(run).cast("bigint"))
        tables.overwrite_partitions(batch, target, ["run"])
        last = i == len(pending) - 1
        mark = hi + 1 if last else range_of_run(origin, width, pending[i + 1])[0]
        status = control.DONE if last else control.IN_PROGRESS
        control.write_state(spark, state_path, BACKFILL, mark_id=mark, status=status)
        if not last and max_runs is not None and i + 1 >= max_runs:
            return status
    if not pending:
        control.write_state(spark, state_path, BACKFILL, mark_id=mark, status=control.DONE)
    return control.DONE
