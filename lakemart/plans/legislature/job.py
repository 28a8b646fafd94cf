"""The daily legislature job: bronze loads, cleaned tables, then the expense and vote star.

Every step is idempotent (keyed inserts, slice replacement, checkpointed streams and
overwritten snapshots), so running the job again, or restarting it after a stop at any
point, ends with the same datasets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.jobs import publish, read_dataset, report, require_unique_keys
from lakemart.plans.legislature import loads, mart
from lakemart.sinks import tables
from lakemart.session import Tables

DATASETS = [
    "deputies_incremental_load", "votes_incremental_load", "expenses_month_replace", "cleaned_deputados",
    "cleaned_partidos", "cleaned_despesas", "cleaned_votacoes", "dim_deputado", "dim_partido", "dim_tipo_despesa",
    "dim_fornecedor", "dim_orgao", "dim_tempo", "fact_despesas", "fact_votacoes",
]
# Key column of each published dimension, checked for duplicates before the run ends.
DIMENSION_KEYS = {
    "dim_deputado": "sk_deputado",
    "dim_partido": "id",
    "dim_tipo_despesa": "sk_tipo_despesa",
    "dim_fornecedor": "sk_fornecedor",
    "dim_orgao": "sk_orgao",
    "dim_tempo": "sk_data",
}
EVERY_VOTE = dt.datetime(1900, 1, 1)


def run(spark: SparkSession, root: str, warehouse: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    raw = Tables(spark, root)
    state = f"{warehouse}/controle"
    w = warehouse
    loads.load_deputies(spark, raw.deputies, f"{w}/deputies_incremental_load", state)
    loads.load_votes(spark, raw.votes, f"{w}/votes_incremental_load", state, as_of, mark=EVERY_VOTE)
    loads.replace_expense_months(spark, raw.expenses, f"{w}/expenses_month_replace", state)

    loads.refresh_cleaned_deputies(spark, f"{root}/deputies.parquet", f"{w}/cleaned_deputados", f"{w}/_streams/deputados")
    loads.refresh_cleaned_parties(spark, f"{root}/parties.parquet", f"{w}/cleaned_partidos", f"{w}/_streams/partidos")
    loads.refresh_cleaned_votes(spark, f"{w}/votes_incremental_load", f"{w}/cleaned_votacoes", f"{w}/_streams/votacoes")
    publish(w, "cleaned_despesas", mart.clean_expenses(read_dataset(spark, w, "expenses_month_replace")))

    deputies = read_dataset(spark, w, "cleaned_deputados")
    parties = read_dataset(spark, w, "cleaned_partidos")
    expenses = read_dataset(spark, w, "cleaned_despesas")
    votes = read_dataset(spark, w, "cleaned_votacoes")
    publish(w, "dim_deputado", mart.dim_deputado(deputies))
    publish(w, "dim_partido", mart.dim_partido(parties))
    publish(w, "dim_tipo_despesa", mart.dim_tipo_despesa(expenses))
    publish(w, "dim_fornecedor", mart.dim_fornecedor(expenses))
    publish(w, "dim_orgao", mart.dim_orgao(votes))
    publish(w, "dim_tempo", mart.dim_tempo(expenses, votes))
    facts = mart.fact_despesas(expenses).withColumn("ano_mes", (F.col("sk_data") / 100).cast("int"))
    publish(w, "fact_despesas", facts, partition_by=["ano_mes"], cluster_by=["sk_deputado", "sk_data"])
    publish(w, "fact_votacoes", mart.fact_votacoes(votes))
    require_unique_keys(spark, w, DIMENSION_KEYS)
    return report(spark, w, DATASETS)


def marks(spark: SparkSession, warehouse: str) -> DataFrame:
    """The job's control table."""
    return tables.read(spark, f"{warehouse}/controle")
