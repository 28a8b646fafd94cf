"""Loading reference prices from the public price API for the latest period.

The work list is every known vehicle (brand, model, model-year code) in the latest period.
Vehicles whose price for that period is stored are not asked again. One stored with an unreadable
price is, and a readable answer is added as a newer row, as the bronze table is insert-only. Each request runs inside executors with rate-limit retries, a 404 means the
vehicle has no price in that period, and any other failure becomes a dead-letter row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.vehicles.mart import price_value
from lakemart.sinks import control, tables
from lakemart.sources.fetch import Transport, fetch_per_row, split_failures

# Fields of a price answer in the API and the bronze columns they load into.
PRICE_API_FIELDS = {
    "price": "valor",
    "model": "modelo_fipe",
    "modelYear": "ano_modelo",
    "fuel": "combustivel",
    "codeFipe": "codigo_fipe",
    "referenceMonth": "mes_referencia_fipe",
}
PRICE_RECORD = "price STRING, model STRING, modelYear BIGINT, fuel STRING, codeFipe STRING, referenceMonth STRING"
REQUEST = ["id_referencia", "mes_referencia", "id_marca", "nome_marca", "id_modelo", "nome_modelo", "id_ano", "nome_ano"]
KEY = ["id_referencia", "id_modelo", "id_ano"]
NO_PRICE = 404
PROCESS = "fipe"


def latest_period_work_list(cleaned: DataFrame, periods: DataFrame) -> DataFrame:
    """Every known vehicle paired with the latest period.

    The latest period and its label are two scalars read on the driver and added as
    literals; names come from each vehicle's newest cleaned fetch.
    """
    latest = periods.agg(F.max("id_referencia")).first()[0]
    label_row = periods.filter(F.col("id_referencia") == F.lit(latest)).select("mes_referencia").first()
    label = None if label_row is None else label_row[0]
    vehicles = cleaned.groupBy("id_marca", "id_modelo", "id_ano").agg(
        F.max_by(F.struct("nome_marca", "nome_modelo", "nome_ano"), F.struct("id_referencia", "dt_ingestao")).alias("_n")
    )
    work = vehicles.select(
        F.lit(latest).cast("bigint").alias("id_referencia"),
        F.lit(label).cast("string").alias("mes_referencia"),
        "id_marca",
        F.col("_n.nome_marca").alias("nome_marca"),
        "id_modelo",
        F.col("_n.nome_modelo").alias("nome_modelo"),
        "id_ano",
        F.col("_n.nome_ano").alias("nome_ano"),
    )
    return work.filter(F.col("id_referencia").isNotNull())


def price_requests(work: DataFrame, base_url: str) -> DataFrame:
    url = F.format_string(
        f"{base_url.rstrip('/')}/carros/marcas/%d/modelos/%d/anos/%s?referencia=%d",
        "id_marca", "id_modelo", "id_ano", "id_referencia",
    )
    return work.select(*REQUEST, url.alias("url"))


def load_prices(
    spark: SparkSession,
    work: DataFrame,
    transport: Transport,
    bronze: str,
    dead_letters: str,
    state: str,
    at: dt.datetime,
    base_url: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    **options,
) -> DataFrame:
    """Fetch prices for the vehicles of the work list without a readable one yet and insert them.

    Returns the inserted rows. The responses are checkpointed so each vehicle is fetched
    once although they are read twice (prices and dead letters).
    """
    pending, readable = work, price_value().isNotNull()
    stored = tables.read(spark, bronze).select(*KEY, "valor") if tables.exists_for_write(spark, bronze) else None
    if stored is not None:
        pending = work.join(stored.where(readable), KEY, "left_anti").select(*work.columns)
    requests = price_requests(pending, base_url)
    if prepare is not None:
        requests = prepare(requests)
    responses = fetch_per_row(requests, "url", transport, keep=REQUEST, **options).checkpoint()
    ok, dead = split_failures(responses, empty_ok=[NO_PRICE])
    answer = F.from_json("body", PRICE_RECORD)
    rows = ok.select(
        *REQUEST, *[answer[api].alias(col) for api, col in PRICE_API_FIELDS.items()], F.lit(at).alias("dt_ingestao")
    ).select(
        "id_referencia", "mes_referencia", "id_marca", "nome_marca", "id_modelo", "nome_modelo", "id_ano", "nome_ano",
        "valor", "modelo_fipe", "ano_modelo", "combustivel", "codigo_fipe", "mes_referencia_fipe", "dt_ingestao",
    )
    if stored is not None:  # an answer that still can't be read is there already
        rows = rows.where(readable).union(rows.where(~readable).join(stored, KEY, "left_anti").select(*rows.columns))
    inserted = tables.insert_new(spark, bronze, rows, [*KEY, "dt_ingestao"])
    tables.append(dead, dead_letters)
    summary = inserted.agg(F.max("id_referencia").alias("m"), F.count(F.lit(1)).alias("n")).first()
    if summary["n"]:
        control.write_state(spark, state, PROCESS, mark_id=summary["m"], row_count=summary["n"])
    return inserted
