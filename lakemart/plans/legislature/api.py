"""Entry points of the legislature domain: each takes a session and the folder holding the
raw tables (``deputies``, ``parties``, ``expenses``, ``votes``) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from lakemart.operators.incremental import month_work_list
from lakemart.plans.legislature import findings, loads
from lakemart.plans.legislature import queries as q
from lakemart.plans.legislature.mart import LegislatureMart
from lakemart.session import Tables, run_folder


def mart(spark: SparkSession, root: str) -> LegislatureMart:
    t = Tables(spark, root)
    return LegislatureMart(t.deputies, t.parties, t.expenses, t.votes)


def expenses_month_replace(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).expenses_month_replace


def cleaned_despesas(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).cleaned_despesas


def cleaned_votacoes(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).cleaned_votacoes


def expense_quality_report(spark: SparkSession, root: str) -> DataFrame:
    from lakemart.plans.legislature.mart import expense_quality_report as report

    return report(mart(spark, root).expenses)


def dim_deputado(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_deputado


def dim_partido(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_partido


def dim_tipo_despesa(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_tipo_despesa


def dim_fornecedor(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_fornecedor


def dim_orgao(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_orgao


def dim_tempo(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_tempo


def fact_despesas(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).fact_despesas


def fact_votacoes(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).fact_votacoes


def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    return q.top_spenders(mart(spark, root))


def category_share(spark: SparkSession, root: str) -> DataFrame:
    return q.category_share(mart(spark, root))


def top_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return q.top_suppliers(mart(spark, root))


def approval_rate(spark: SparkSession, root: str) -> DataFrame:
    return q.approval_rate(mart(spark, root))


def spend_by_region(spark: SparkSession, root: str) -> DataFrame:
    return q.spend_by_region(mart(spark, root))


def monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return q.monthly_spend(mart(spark, root))


def spend_by_party_state(spark: SparkSession, root: str) -> DataFrame:
    return q.spend_by_party_state(mart(spark, root))


def expense_type_frequency(spark: SparkSession, root: str) -> DataFrame:
    return q.expense_type_frequency(mart(spark, root))


def monthly_distinct_suppliers_approx(spark: SparkSession, root: str) -> DataFrame:
    return q.monthly_distinct_suppliers_approx(mart(spark, root))


def cleaned_deputados(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned deputies refreshed by an append-only stream over the deputy table."""
    folder = run_folder(spark, "cleaned_deputados")
    target = f"{folder}/cleaned_deputados"
    loads.refresh_cleaned_deputies(spark, f"{root}/deputies.parquet", target, f"{folder}/_checkpoint")
    return spark.read.parquet(target)


def cleaned_partidos(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned parties refreshed by an append-only stream over the party table."""
    folder = run_folder(spark, "cleaned_partidos")
    target = f"{folder}/cleaned_partidos"
    loads.refresh_cleaned_parties(spark, f"{root}/parties.parquet", target, f"{folder}/_checkpoint")
    return spark.read.parquet(target)


def deputies_incremental_load(spark: SparkSession, root: str, mark: int = 0) -> DataFrame:
    """Rows appended to a fresh bronze deputy table by one load from ``mark``."""
    folder = run_folder(spark, "deputies_incremental_load")
    return loads.load_deputies(spark, Tables(spark, root).deputies, f"{folder}/raw_deputados", f"{folder}/controle", mark)


def parties_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended to a fresh bronze party table by its first load."""
    folder = run_folder(spark, "parties_incremental_load")
    return loads.load_parties(spark, Tables(spark, root).parties, f"{folder}/raw_partidos", f"{folder}/controle")


def votes_incremental_load(
    spark: SparkSession, root: str, as_of: dt.date = q.DEFAULT_AS_OF, mark: dt.datetime | None = None
) -> DataFrame:
    """Votes inserted into a fresh bronze vote table by one load (no stored mark: the
    default cursor of ``as_of`` minus 30 days, unless ``mark`` is given)."""
    folder = run_folder(spark, "votes_incremental_load")
    return loads.load_votes(spark, Tables(spark, root).votes, f"{folder}/raw_votacoes", f"{folder}/controle", as_of, mark)


def expense_month_work_list(spark: SparkSession, root: str, as_of: dt.date = q.DEFAULT_AS_OF) -> DataFrame:
    """Deputy x month requests from three months before ``as_of`` through its month."""
    return month_work_list(Tables(spark, root).deputies, "id", as_of)


def legislature_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole legislature job into a fresh warehouse folder; one row per written dataset."""
    from lakemart.plans.legislature import job
    from lakemart.session import run_folder

    return job.run(spark, root, run_folder(spark, "legislature_job"))


def supplier_concentration(spark: SparkSession, root: str) -> DataFrame:
    return q.supplier_concentration(mart(spark, root))


def votes_by_bill_type(spark: SparkSession, root: str) -> DataFrame:
    return q.votes_by_bill_type(mart(spark, root))


def dim_deputado_historico(spark: SparkSession, root: str) -> DataFrame:
    """Load the deputies into a new stored history and read it back."""
    path = f"{run_folder(spark, 'dim_deputado_historico')}/dim_deputado_historico"
    loads.load_deputy_history(spark, Tables(spark, root).deputies, path)
    return spark.read.parquet(path)


def spend_by_party_held(spark: SparkSession, root: str) -> DataFrame:
    return q.spend_by_party_held(mart(spark, root))


def expense_load_control(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 31)) -> DataFrame:
    """Record what a logged expense load lost, and list what the run on ``as_of`` has to ask."""
    from lakemart.plans.legislature.outcomes import next_requests, record_outcomes

    raw, folder = Tables(spark, root), run_folder(spark, "expense_load_control")
    dead, state = f"{folder}/dead_letters", f"{folder}/controle"
    record_outcomes(spark, raw.expense_requests, dead, state)
    return next_requests(spark, raw.deputies, raw.expense_requests, dead, state, as_of)


def supplier_resolution(spark: SparkSession, root: str) -> DataFrame:
    return findings.supplier_resolution(mart(spark, root))


def atypical_spending(spark: SparkSession, root: str) -> DataFrame:
    return findings.atypical_spending(mart(spark, root))


def deputy_groups(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return findings.deputy_groups(mart(spark, root), k)


def expense_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load every expense load's changes into a new stored feed and read it back."""
    from lakemart.plans.legislature.change_feed import load_changes

    folder = run_folder(spark, "expense_change_feed")
    load_changes(spark, mart(spark, root).expenses, f"{folder}/feed", f"{folder}/controle")
    return spark.read.parquet(f"{folder}/feed")
