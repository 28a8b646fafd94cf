"""Analytical queries over the legislature star.

Aggregations run on the large side first (per deputy, per day) and join the
one-row-per-key dimensions afterwards, so the joins see pre-aggregated rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.numbers import rounded_ratio
from lakemart.functions import month_label, region_of
from lakemart.operators.history import as_of as held_as_of
from lakemart.plans.legislature.mart import EXPENSE_CORE, LegislatureMart, month_replaced_expenses

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def _year_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    return dt.date(as_of.year, 1, 1), dt.date(as_of.year + 1, 1, 1)


def in_year(col: str, as_of: dt.date) -> Column:
    """Date range predicate for the calendar year of ``as_of`` (range, not ``year(col)=``)."""
    start, end = _year_bounds(as_of)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def round2(c: Column) -> Column:
    return F.round(c, 2)


def top_spenders(mart: LegislatureMart, as_of: dt.date = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The ``k`` deputies with the highest net spend in the year of ``as_of``."""
    per_deputy = (
        mart.cleaned_expenses_with("data_documento", "valor_liquido").filter(in_year("data_documento", as_of))
        .groupBy("id_deputado")
        .agg(
            F.count(F.lit(1)).alias("qtd_despesas"),
            F.sum("valor_liquido").alias("total_gasto"),
        )
    )
    joined = per_deputy.join(mart.dim_deputado, per_deputy.id_deputado == F.col("id"))
    out = joined.select(
        F.col("id"),
        F.col("nome").alias("deputado"),
        F.col("sigla_partido").alias("partido"),
        F.col("sigla_uf").alias("uf"),
        F.col("qtd_despesas").cast("bigint"),
        F.col("total_gasto").cast("decimal(25,2)"),
        rounded_ratio(F.col("total_gasto"), F.col("qtd_despesas")).cast("decimal(19,2)").alias("valor_medio_despesa"),
    )
    return out.orderBy(F.desc("total_gasto"), F.asc("id")).limit(k)


def category_share(mart: LegislatureMart, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Net spend per party and category in the year, with the category's share of the party."""
    per_deputy_type = (
        mart.cleaned_expenses_with("data_documento", "tipo_despesa", "valor_liquido").filter(in_year("data_documento", as_of))
        .groupBy("id_deputado", "tipo_despesa")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("valor_liquido").alias("v"))
    )
    dep = mart.dim_deputado.select("id", "sigla_partido")
    party = mart.dim_partido.select(F.col("sigla").alias("partido"))
    joined = per_deputy_type.join(dep, per_deputy_type.id_deputado == dep.id).join(
        party, F.col("sigla_partido") == F.col("partido")
    )
    grouped = joined.groupBy("partido", "tipo_despesa").agg(
        F.sum("n").alias("qtd_despesas"), F.sum("v").alias("total_gasto")
    )
    party_total = F.sum("total_gasto").over(Window.partitionBy("partido"))
    return grouped.select(
        "partido",
        "tipo_despesa",
        F.col("qtd_despesas").cast("bigint"),
        F.col("total_gasto").cast("decimal(25,2)"),
        rounded_ratio(F.col("total_gasto") * 100, party_total).alias("percentual_partido"),
    )


def top_suppliers(
    mart: LegislatureMart, as_of: dt.date = DEFAULT_AS_OF, min_docs: int = 50, k: int = 30
) -> DataFrame:
    """Suppliers paid most since the start of the previous year, with at least ``min_docs`` documents."""
    since = dt.date(as_of.year - 1, 1, 1)
    rows = mart.cleaned_expenses_with("data_documento", "nome_fornecedor", "valor_liquido").filter(
        (F.col("data_documento") >= F.lit(since))
        & F.col("nome_fornecedor").isNotNull()
        & (F.trim("nome_fornecedor") != "")
    )
    grouped = rows.groupBy(F.col("nome_fornecedor").alias("fornecedor")).agg(
        F.count_distinct("id_deputado").alias("qtd_deputados"),
        F.count(F.lit(1)).alias("qtd_despesas"),
        F.sum("valor_liquido").alias("total_recebido"),
    )
    out = grouped.filter(F.col("qtd_despesas") >= min_docs).select(
        "fornecedor",
        F.col("qtd_deputados").cast("bigint"),
        F.col("qtd_despesas").cast("bigint"),
        F.col("total_recebido").cast("decimal(25,2)"),
        rounded_ratio(F.col("total_recebido"), F.col("qtd_despesas")).cast("decimal(19,2)").alias("valor_medio"),
    )
    return out.orderBy(F.desc("total_recebido"), F.asc("fornecedor")).limit(k)


def name_mentions(
    texts: DataFrame, key_col: str, text_col: str, names: DataFrame, name_col: str, gram: int = 8
) -> DataFrame:
    """Exact, case-sensitive substring links between texts and names, as equi-joins.

    Each name is keyed by its first ``min(gram, length)`` characters. Each text emits, for
    every key length in use, its substring of that length at every position; only
    ``(key, position, substring)`` rows leave the task, never the text itself. A hash join
    on (length, substring) yields candidate positions, and one join back to the texts
    confirms the whole name at that position. Work is linear in text length; no
    text x name product is formed. The distinct key lengths (at most ``gram + 1`` small
    integers) are the only values read on the driver.

    Returns ``key_col`` plus the columns of ``names``, one row per linked (text, name row).
    """
    klen = F.least(F.length(name_col), F.lit(gram))
    keyed = (
        names.filter(F.col(name_col).isNotNull())
        .withColumn("_klen", klen)
        .withColumn("_gram", F.expr(f"substring({name_col}, 1, _klen)"))
    )
    lengths = sorted(r[0] for r in keyed.select("_klen").distinct().collect())
    base = texts.select(key_col, text_col).filter(F.col(text_col).isNotNull())
    name_cols = [c for c in names.columns]
    if not lengths:
        return keyed.select(F.lit(None).cast(base.schema[key_col].dataType).alias(key_col), *name_cols).limit(0)
    grams = None
    text = F.col(text_col)
    for n in lengths:
        last = F.length(text) - F.lit(n) + 1 if n > 0 else F.lit(1)
        one = (
            base.select(key_col, text, F.explode(F.sequence(F.lit(1), F.greatest(last, F.lit(0)))).alias("_pos"))
            .filter(F.col("_pos") >= 1)
            .select(key_col, F.lit(n).alias("_klen"), "_pos", F.expr(f"substring({text_col}, _pos, {n})").alias("_gram"))
        )
        grams = one if grams is None else grams.unionByName(one)
    candidates = grams.join(keyed, ["_klen", "_gram"])
    confirmed = candidates.join(base, key_col).filter(
        F.expr(f"substring({text_col}, _pos, length({name_col})) = {name_col}")
    )
    return confirmed.select(key_col, *name_cols).distinct()


def approval_rate(mart: LegislatureMart, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per party, the approved share of votes whose text names one of its deputies."""
    votes = mart.cleaned_votacoes.filter(in_year("data", as_of)).select("id", "aprovacao", "objeto_votacao")
    deputies = mart.dim_deputado.select(F.col("id").alias("id_dep"), "nome", "sigla_partido")
    links = name_mentions(votes, "id", "objeto_votacao", deputies, "nome")
    linked = links.join(votes.select("id", "aprovacao"), "id")
    party = mart.dim_partido.select(F.col("sigla").alias("partido"))
    joined = linked.join(party, F.col("sigla_partido") == F.col("partido"))
    grouped = joined.groupBy("partido").agg(
        F.count(F.lit(1)).alias("total_votacoes"),
        F.count_if(F.col("aprovacao") == 1).alias("votacoes_aprovadas"),
    )
    return grouped.select(
        "partido",
        F.col("total_votacoes").cast("bigint"),
        F.col("votacoes_aprovadas").cast("bigint"),
        round2(F.col("votacoes_aprovadas").cast("decimal(20,0)") * 100 / F.col("total_votacoes"))
        .cast("decimal(38,2)")
        .alias("taxa_aprovacao_pct"),
    )


def spend_by_region(mart: LegislatureMart, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Net spend in the year per deputy state, with its region and per-deputy figures."""
    per_deputy = (
        mart.cleaned_expenses_with("data_documento", "valor_liquido").filter(in_year("data_documento", as_of))
        .groupBy("id_deputado")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("valor_liquido").alias("v"))
    )
    dep = mart.dim_deputado.select("id", F.col("sigla_uf").alias("uf"))
    joined = per_deputy.join(dep, per_deputy.id_deputado == dep.id)
    grouped = joined.groupBy("uf").agg(
        F.count_distinct("id").alias("qtd_deputados"),
        F.sum("v").alias("total_gasto"),
        F.sum("n").alias("n"),
    )
    return grouped.select(
        region_of("uf").alias("regiao"),
        "uf",
        F.col("qtd_deputados").cast("bigint"),
        F.col("total_gasto").cast("decimal(25,2)"),
        rounded_ratio(F.col("total_gasto"), F.col("qtd_deputados")).alias("gasto_per_capita_deputado"),
        rounded_ratio(F.col("total_gasto"), F.col("n")).cast("decimal(19,2)").alias("gasto_medio_despesa"),
    )


def monthly_spend(mart: LegislatureMart, as_of: dt.date = DEFAULT_AS_OF, days: int = 730) -> DataFrame:
    """Per month of document date since ``as_of - days``: active deputies, documents, totals, means."""
    since = as_of - dt.timedelta(days=days)
    rows = mart.cleaned_expenses_with("data_documento", "valor_liquido").filter(F.col("data_documento") >= F.lit(since))
    grouped = rows.groupBy(month_label("data_documento").alias("mes_ano")).agg(
        F.count_distinct("id_deputado").alias("qtd_deputados_ativos"),
        F.count(F.lit(1)).alias("qtd_despesas"),
        F.sum("valor_liquido").alias("total_gasto"),
    )
    return grouped.select(
        "mes_ano",
        F.col("qtd_deputados_ativos").cast("bigint"),
        F.col("qtd_despesas").cast("bigint"),
        F.col("total_gasto").cast("decimal(25,2)"),
        rounded_ratio(F.col("total_gasto"), F.col("qtd_despesas")).cast("decimal(19,2)").alias("valor_medio"),
        rounded_ratio(F.col("total_gasto"), F.col("qtd_deputados_ativos")).alias("gasto_medio_por_deputado"),
    )


def spend_by_party_state(mart: LegislatureMart, ano: int = 2024) -> DataFrame:
    """Star query: deputies, total and mean net spend per party and state for one year.

    Facts are reduced per deputy key before any join. The calendar join of the star is
    total by construction (the calendar holds every non-null cleaned expense date, and a
    fact needs one), so keeping the year's dates is the fact-side range filter on
    ``sk_data`` and the calendar is not rebuilt. The deputy and party joins do change the
    result (unmatched deputies drop out; a party code held by two parties counts twice)
    and are kept as joins.
    """
    lo, hi = ano * 10000 + 101, ano * 10000 + 1231
    facts = (
        mart.facts_with("sk_deputado", "sk_data", "valor_liquido").filter(F.col("sk_data").between(lo, hi))
        .groupBy("sk_deputado")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("valor_liquido").alias("v"))
    )
    dep = mart.dim_deputado.select("sk_deputado", "sigla_partido", F.col("sigla_uf").alias("uf"))
    party = mart.dim_partido.select(F.col("sigla").alias("partido"))
    joined = facts.join(dep, "sk_deputado").join(party, F.col("sigla_partido") == F.col("partido"))
    grouped = joined.groupBy("partido", "uf").agg(
        F.count_distinct("sk_deputado").alias("qtd_deputados"),
        F.sum("v").alias("total_despesas"),
        F.sum("n").alias("n"),
    )
    return grouped.select(
        "partido",
        "uf",
        F.col("qtd_deputados").cast("bigint"),
        F.col("total_despesas").cast("decimal(25,2)"),
        rounded_ratio(F.col("total_despesas"), F.col("n")).cast("decimal(19,2)").alias("media_despesa"),
    )


def expense_type_frequency(mart: LegislatureMart, k: int = 20) -> DataFrame:
    """The ``k`` most frequent expense categories exactly as stored (null is a value)."""
    counts = month_replaced_expenses(mart.expenses.select(*EXPENSE_CORE, "tipo_despesa")).groupBy("tipo_despesa").agg(F.count(F.lit(1)).cast("bigint").alias("qtd"))
    return counts.orderBy(F.desc("qtd"), F.asc_nulls_first("tipo_despesa")).limit(k)


def monthly_distinct_suppliers_approx(mart: LegislatureMart, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct suppliers and deputies per document month.

    ``rsd`` 0.01 keeps the standard error at 1%, far inside a 5% tolerance; the sketch is
    merged across tasks, so no per-month set of values is ever held.
    """
    rows = mart.cleaned_expenses_with("data_documento", "cnpj_cpf_fornecedor").filter(F.col("data_documento").isNotNull())
    grouped = rows.groupBy(month_label("data_documento").alias("mes_ano")).agg(
        F.approx_count_distinct("cnpj_cpf_fornecedor", rsd).alias("fornecedores"),
        F.approx_count_distinct("id_deputado", rsd).alias("deputados"),
        F.count(F.lit(1)).alias("documentos"),
    )
    return grouped.select(
        "mes_ano",
        F.col("fornecedores").cast("bigint"),
        F.col("deputados").cast("bigint"),
        F.col("documentos").cast("bigint"),
    )


def supplier_concentration(mart: LegislatureMart, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How concentrated each expense category's spending is among suppliers in the year.

    Per category: suppliers (distinct tax ids, a missing id counted as one), total net
    spend, the largest single supplier's share, and the Herfindahl index (sum of squared
    supplier shares, 0 to 1). Spend is first reduced per (category, supplier), so a supplier
    holding a large share of the rows is collapsed map-side.
    """
    rows = mart.cleaned_expenses_with("data_documento", "tipo_despesa", "cnpj_cpf_fornecedor", "valor_liquido").filter(in_year("data_documento", as_of) & F.col("tipo_despesa").isNotNull())
    per_supplier = rows.groupBy("tipo_despesa", F.coalesce("cnpj_cpf_fornecedor", F.lit("")).alias("fornecedor")).agg(
        F.sum("valor_liquido").alias("v")
    )
    total = F.sum("v").over(Window.partitionBy("tipo_despesa"))
    shares = per_supplier.withColumn("_share", F.try_divide(F.col("v").cast("double"), total.cast("double")))
    grouped = shares.groupBy("tipo_despesa").agg(
        F.count(F.lit(1)).alias("qtd_fornecedores"),
        F.sum("v").alias("total_gasto"),
        F.max("_share").alias("_top"),
        F.sum(F.col("_share") * F.col("_share")).alias("_hhi"),
    )
    return grouped.select(
        "tipo_despesa",
        F.col("qtd_fornecedores").cast("bigint"),
        F.col("total_gasto").cast("decimal(25,2)"),
        F.round(F.col("_top") * 100, 2).alias("maior_participacao_pct"),
        F.round("_hhi", 4).alias("indice_herfindahl"),
    )


def votes_by_bill_type(mart: LegislatureMart) -> DataFrame:
    """Vote outcomes per bill type and bill year: votes, approved, rejected, without an
    outcome, and the approved share of votes with an outcome."""
    votes = mart.cleaned_votacoes
    grouped = votes.groupBy(
        F.trim("proposicao_cod_tipo").alias("tipo_proposicao"), F.trim("proposicao_ano").alias("ano_proposicao")
    ).agg(
        F.count(F.lit(1)).alias("qtd_votacoes"),
        F.count_if(F.col("aprovacao") == 1).alias("aprovadas"),
        F.count_if(F.col("aprovacao") == 0).alias("rejeitadas"),
        F.count_if(F.col("aprovacao").isNull()).alias("sem_resultado"),
    )
    decided = F.col("aprovadas") + F.col("rejeitadas")
    return grouped.select(
        "tipo_proposicao",
        "ano_proposicao",
        *[F.col(c).cast("bigint") for c in ["qtd_votacoes", "aprovadas", "rejeitadas", "sem_resultado"]],
        F.round(F.try_divide(F.col("aprovadas").cast("decimal(20,0)") * 100, decided.cast("decimal(20,0)")), 2)
        .cast("decimal(38,2)")
        .alias("taxa_aprovacao_pct"),
    )


def spend_by_party_held(mart: LegislatureMart) -> DataFrame:
    """Net spending per year and party, each document counted for the party that its deputy belonged
    to when its month ended. Later changes of party leave earlier months as they are.

    Documents are added up per deputy and month before they meet the deputies' history.
    """
    month = ["id_deputado", "ano", "mes"]
    spent = mart.cleaned_expenses_with("valor_liquido").groupBy(*month).agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_liquido").alias("v")
    )
    ended = F.add_months(F.make_date(F.col("ano").cast("int"), F.col("mes").cast("int"), F.lit(1)), 1)
    held = held_as_of(
        spent.withColumn("fim", ended.cast("timestamp_ntz")), "fim",
        mart.dim_deputado_historico.withColumnRenamed("id", "id_deputado"), "id_deputado", ["sigla_partido"],
    )
    return held.groupBy("ano", "sigla_partido").agg(
        F.count_distinct("id_deputado").alias("qtd_deputados"),
        F.sum("n").alias("qtd_documentos"),
        F.sum("v").cast("decimal(25,2)").alias("total_liquido"),
    )
