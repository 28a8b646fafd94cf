"""Findings in the expenses: who was paid without a tax id, who spends far more than the others
in a category, and which deputies spend alike."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.text import letters_and_digits
from lakemart.operators.grouping import similar_groups
from lakemart.plans.legislature.mart import LegislatureMart
from lakemart.session import checkpoint_root


def supplier_resolution(mart: LegislatureMart) -> DataFrame:
    """Documents without a supplier's tax id, with the id that the same supplier name has elsewhere.

    Names are the same if their letters and digits are, whatever their case, accents, spaces and
    punctuation. ``candidatos`` counts the tax ids of the name; only a single one is taken.
    """
    rows = mart.cleaned_expenses_with("nome_fornecedor", "cnpj_cpf_fornecedor", "valor_liquido").withColumn(
        "_name", letters_and_digits("nome_fornecedor")
    )
    has_id = F.coalesce(F.col("cnpj_cpf_fornecedor").rlike(r"\S"), F.lit(False))
    ids = rows.filter(has_id & F.col("_name").isNotNull()).select("_name", "cnpj_cpf_fornecedor").distinct()
    known = ids.groupBy("_name").agg(F.count(F.lit(1)).alias("_n"), F.min("cnpj_cpf_fornecedor").alias("_id"))
    return rows.filter(~has_id).join(known, "_name", "left").select(
        "cod_documento",
        "nome_fornecedor",
        "valor_liquido",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("candidatos"),
        F.when(F.col("_n") == 1, F.col("_id")).alias("cnpj_cpf"),
    )


def atypical_spending(mart: LegislatureMart, deviations: float = 2.0) -> DataFrame:
    """Deputies whose net spend in a category and month exceeds the mean of all deputies by more than
    ``deviations`` standard deviations.

    Means are combined before they are shuffled, so a category that most deputies use is no burden.
    """
    month = ["ano", "mes", "tipo_despesa"]
    totals = mart.cleaned_expenses_with("tipo_despesa", "valor_liquido").groupBy("id_deputado", *month).agg(
        F.sum("valor_liquido").cast("decimal(25,2)").alias("total_liquido")
    )
    total = F.col("total_liquido").cast("double")
    peers = totals.groupBy(*[F.col(c).alias(f"_{c}") for c in month]).agg(F.avg(total).alias("media"), F.stddev_samp(total).alias("desvio"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in month])
    alerts = totals.join(peers, same).filter(total - (F.col("media") + deviations * F.col("desvio")) >= 0.01)
    deputies = mart.dim_deputado.select(F.col("id").alias("id_deputado"), "nome", "sigla_partido")
    return alerts.join(deputies, "id_deputado", "left").select(
        "id_deputado", "nome", "sigla_partido", *month, "total_liquido", "media", "desvio"
    )


def deputy_groups(mart: LegislatureMart, k: int = 5) -> DataFrame:
    """Deputies in ``k`` groups of similar spending: what share of their documents' value falls into each
    category. There are few categories, so a deputy's shares fit one row and their names the driver.

    The sums are checkpointed, so that the expenses are read once for names and shares."""
    spent = mart.cleaned_expenses_with("tipo_despesa").groupBy("id_deputado", "tipo_despesa").agg(F.sum("valor_documento").alias("v"))
    checkpoint_root(spent.sparkSession)
    spent = spent.checkpoint()
    kinds = sorted((r[0] for r in spent.select("tipo_despesa").distinct().collect()), key=lambda kind: (kind is not None, kind or ""))
    per_kind = [
        F.coalesce(F.sum(F.when(F.col("tipo_despesa").eqNullSafe(F.lit(kind)), F.col("v"))).cast("double"), F.lit(0.0)) for kind in kinds
    ]
    shares = spent.groupBy("id_deputado").agg(F.array(*per_kind).alias("spent"), F.sum("v").cast("double").alias("total"))
    profiles = shares.select("id_deputado", F.transform("spent", lambda v: v / F.col("total")).alias("values"))
    return similar_groups(profiles, "id_deputado", k).toDF("id_deputado", "grupo", "membros", "distancia")
