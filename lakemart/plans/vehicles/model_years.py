"""Loading the model years of every model from the price API, a few brands per run.

The API limits how often it may be asked, so a run asks one model after another, in the order of
their brands, and ends at a request that stays rate-limited. Each run lands its answers, stores
the new model years, logs its outcome and then moves the mark. A run that is stopped anywhere
is followed by one that starts from the same mark, so no brand is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.incremental import next_key_batch
from lakemart.plans.vehicles.loads import MODEL_YEARS
from lakemart.sinks import control, tables
from lakemart.sources.fetch import OK, RATE_LIMITED, Transport, fetch_per_row

MODEL = ["id_marca", "id_modelo"]
#: Fields of a model-year answer and its columns.
YEARS = "ARRAY<STRUCT<code: STRING, name: STRING>>"
RUN = "rodada INT, marca_inicio BIGINT, marca_fim BIGINT, status STRING, ultimo_id BIGINT, modelos_gravados BIGINT"


def run_status(responses: DataFrame) -> str:
    """What a run's answers amount to: a rate limit outweighs other failures, and those outweigh success."""
    limited, failed = responses.agg(
        F.coalesce(F.bool_or(F.col("status") == RATE_LIMITED), F.lit(False)),
        F.coalesce(F.bool_or(~F.col("status").eqNullSafe(OK)), F.lit(False)),
    ).first()
    return control.RATE_LIMITED if limited else control.FAILED if failed else control.SUCCESS


def stored_models(spark: SparkSession, years: str) -> int:
    if not tables.exists(spark, years):
        return 0
    return spark.read.schema("id_modelo BIGINT").parquet(years).agg(F.count_distinct("id_modelo")).first()[0]


def load_next_brands(
    spark: SparkSession,
    models: DataFrame,
    transport: Transport,
    warehouse: str,
    base_url: str,
    n: int = 5,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    **options,
) -> str:
    """One run: ask the models of the next ``n`` brands of ``models`` (``id_marca``, ``id_modelo``) for
    their model years; returns the run's status, ``SEM_DADOS`` if no brand was left.

    Under ``warehouse``, ``respostas`` holds every run's answers, ``anos`` the model years (one row for
    each ``id_modelo`` and ``id_ano``, never changed once stored), ``rodadas`` a row per run and
    ``controle`` the mark: the last brand after success, otherwise the first, which the next run
    then asks again. ``prepare`` may add columns that the transport needs to the requests.
    """
    answers, years, runs, state = (f"{warehouse}/{name}" for name in ("respostas", "anos", "rodadas", "controle"))
    at = control.read_state(spark, state, MODEL_YEARS) or {}
    mark = at.get("mark_id")
    number = 1 + (spark.read.schema(RUN).parquet(runs).agg(F.max("rodada")).first()[0] if tables.exists(spark, runs) else 0)
    brands = [r[0] for r in next_key_batch(models, "id_marca", mark, at.get("status"), n).collect()]
    if brands:
        url = F.format_string(f"{base_url.rstrip('/')}/carros/marcas/%d/modelos/%d/anos", *MODEL)
        requests = models.where(F.col("id_marca").isin(brands)).select(*MODEL, url.alias("url")).distinct()
        if prepare is not None:
            requests = prepare(requests)
        in_order = requests.repartition(1).sortWithinPartitions(*MODEL)
        landed = fetch_per_row(in_order, "url", transport, keep=MODEL, stop_at_limit=True, **options)
        tables.overwrite_partitions(landed.withColumn("rodada", F.lit(number)), answers, ["rodada"])
        responses = spark.read.schema(landed.schema).parquet(f"{answers}/rodada={number}")
        found = responses.where(F.col("status") == OK).select(*MODEL, F.inline(F.from_json("body", YEARS)).alias("id_ano", "nome_ano"))
        tables.insert_new(spark, years, found.dropDuplicates(["id_modelo", "id_ano"]), ["id_modelo", "id_ano"])
        status = run_status(responses)
        mark = brands[-1] if status == control.SUCCESS else brands[0]
    else:
        status = control.NO_DATA
    ends = (brands[0], brands[-1]) if brands else (None, None)
    tables.append(spark.createDataFrame([(number, *ends, status, mark, stored_models(spark, years))], RUN).coalesce(1), runs)
    control.write_state(spark, state, MODEL_YEARS, mark_id=mark, status=status, row_count=len(brands))
    return status


def load_all_brands(spark: SparkSession, models: DataFrame, transport: Transport, warehouse: str, base_url: str, **options) -> DataFrame:
    """Runs until no brand is left; one row per run, with its brands, status, mark and models stored so far.

    A failure that never ends would repeat its run for good, so that is for the caller's scheduler to limit.
    """
    while load_next_brands(spark, models, transport, warehouse, base_url, **options) != control.NO_DATA:
        pass
    return spark.read.schema(RUN).parquet(f"{warehouse}/rodadas")
