"""Cross-domain datasets: the load control table and the star-schema integrity report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import iso_date, iso_timestamp
from lakemart.operators.incremental import after_id_mark
from lakemart.plans.catalogue import api as catalogue
from lakemart.plans.legislature import api as legislature
from lakemart.plans.legislature import mart as spending
from lakemart.plans.vehicles import api as vehicles
from lakemart.plans.vehicles import mart as pricing
from lakemart.plans.weather import api as weather
from lakemart.plans.weather import mart as climate
from lakemart.sinks import control
from lakemart.session import Tables, run_folder, written


def _day_start(d):
    return None if d is None else dt.datetime.combine(d, dt.time()) if not isinstance(d, dt.datetime) else d


def record_full_load(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Write, process by process, the control rows that loading every source once from an
    empty state leaves behind, then return the control table.

    Each mark comes from one aggregate over the loaded data; only the mark and the count
    reach the driver. The rows are written together, each process in its own partition,
    so only those processes' rows are replaced.
    """
    raw = Tables(spark, root)
    leg = legislature.mart(spark, root)
    rows: list[dict] = []
    r = after_id_mark(raw.deputies, "id", 0).distinct().agg(F.max("id").alias("m"), F.count(F.lit(1)).alias("n")).first()
    rows.append({"process": "deputados", "mark_id": r["m"], "row_count": r["n"]})

    r = leg.expenses_month_replace.agg(F.max(F.struct("ano", "mes")).alias("m"), F.count(F.lit(1)).alias("n")).first()
    first_day = None if r["m"] is None else dt.datetime(int(r["m"]["ano"]), int(r["m"]["mes"]), 1)
    rows.append({"process": "despesas", "mark_time": first_day, "row_count": r["n"]})

    r = raw.votes.agg(
        F.max(iso_timestamp("data_hora_registro")).alias("m"), F.count_distinct("id").alias("n")
    ).first()
    rows.append({"process": "votacoes", "mark_time": r["m"], "row_count": r["n"]})

    r = raw.vehicle_prices.agg(F.max("id_referencia").alias("m"), F.count_distinct("id_referencia").alias("n")).first()
    rows.append({"process": "referencias", "mark_id": r["m"], "row_count": r["n"]})

    w = weather.mart(spark, root)
    for process, series, parsed in [
        ("historical_weather", w.historical_weather_upsert, iso_date("time")),
        ("daily_forecast", w.daily_forecast_upsert, iso_date("time")),
        ("air_quality", w.air_quality_upsert, iso_timestamp("time", with_seconds=False)),
    ]:
        r = series.agg(F.max(parsed).alias("m"), F.count(F.lit(1)).alias("n")).first()
        rows.append({"process": process, "mark_time": _day_start(r["m"]), "row_count": r["n"]})

    items = catalogue.mart(spark, root).list_page_crawl
    for r in items.groupBy("endpoint").agg(F.max("id").alias("m"), F.count(F.lit(1)).alias("n")).collect():
        rows.append({"process": f"list_{r['endpoint']}", "mark_id": r["m"], "row_count": r["n"]})
    control.write_states(spark, state, rows)
    return control.read_all(spark, state)


def load_control_state(spark: SparkSession, root: str) -> DataFrame:
    return record_full_load(spark, root, f"{run_folder(spark, 'load_control_state')}/controle")


DUPLICATES, ORPHANS = "duplicate_keys", "orphans"


def star_integrity(dimensions: Mapping[str, tuple[DataFrame, str]], references: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """One row per check: key values held by more than one dimension row, and fact rows
    whose key has no dimension row (a null key has none).

    ``dimensions`` maps a name to (frame, key column); ``references`` lists (fact name,
    fact frame, key column, dimension name). Every check is an aggregate or an anti-join
    reduced to one count, and all of them run as one job.
    """
    checks = []
    for name, (dim, key) in dimensions.items():
        dup = dim.groupBy(key).count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("v"))
        checks.append(dup.select(F.lit(name).alias("tabela"), F.lit(key).alias("coluna"), F.lit(DUPLICATES).alias("verificacao"), F.col("v").cast("bigint").alias("violacoes")))
    for fact_name, fact, key, dim_name in references:
        dim, dim_key = dimensions[dim_name]
        keys = dim.select(F.col(dim_key).alias("_k")).distinct()
        orphans = fact.select(F.col(key).alias("_k")).join(keys, "_k", "left_anti").agg(F.count(F.lit(1)).alias("v"))
        checks.append(orphans.select(F.lit(fact_name).alias("tabela"), F.lit(key).alias("coluna"), F.lit(ORPHANS).alias("verificacao"), F.col("v").cast("bigint").alias("violacoes")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def require_unique_keys(report: DataFrame) -> None:
    """Fail the run when any dimension key is duplicated."""
    bad = report.filter((F.col("verificacao") == DUPLICATES) & (F.col("violacoes") > 0)).collect()
    if bad:
        raise ValueError(f"duplicated dimension keys: {[(r['tabela'], r['violacoes']) for r in bad]}")


def star_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """The integrity report of all stars. Most cleaned tables feed several dimensions and facts, so each
    of these is cleaned once and kept."""
    leg = legislature.mart(spark, root)
    veh = vehicles.mart(spark, root)
    wea = weather.mart(spark, root)
    keep = lambda rows: written(rows, "star_integrity_check")
    expenses = keep(leg.cleaned_expenses_with(
        "data_documento", "tipo_despesa", "cod_tipo_documento", "tipo_documento", "nome_fornecedor", "cnpj_cpf_fornecedor"
    ))
    votes, prices = keep(leg.cleaned_votacoes), keep(veh.cleaned_fipe)
    series = [keep(s) for s in (wea.cleaned_historical_weather, wea.cleaned_daily_forecast, wea.cleaned_air_quality)]
    dims = {
        "dim_deputado": (leg.dim_deputado, "sk_deputado"),
        "dim_partido": (leg.dim_partido, "id"),
        "dim_tipo_despesa": (spending.dim_tipo_despesa(expenses), "sk_tipo_despesa"),
        "dim_fornecedor": (spending.dim_fornecedor(expenses), "sk_fornecedor"),
        "dim_orgao": (spending.dim_orgao(votes), "sk_orgao"),
        "dim_tempo": (spending.dim_tempo(expenses, votes), "sk_data"),
        "dim_marca": (pricing.dim_marca(prices), "id_marca"),
        "dim_modelo": (pricing.dim_modelo(prices), "id_modelo"),
        "dim_referencia": (veh.dim_referencia, "id_referencia"),
        "dim_veiculo": (pricing.dim_veiculo(prices, pricing.dim_marca(prices)), "sk_veiculo"),
        "dim_localidade": (climate.dim_localidade(*series), "sk_localidade"),
        "dim_tempo_clima": (climate.dim_tempo_clima(*series), "sk_data"),
    }
    fd, fv, fp = spending.fact_despesas(expenses), spending.fact_votacoes(votes), pricing.fact_preco_fipe(prices)
    facts = (climate.fact_clima_historico, climate.fact_previsao_tempo, climate.fact_qualidade_ar)
    fh, ff, fa = (fact(cleaned) for fact, cleaned in zip(facts, series))
    refs = [
        ("fact_despesas", fd, "sk_deputado", "dim_deputado"),
        ("fact_despesas", fd, "sk_data", "dim_tempo"),
        ("fact_despesas", fd, "sk_tipo_despesa", "dim_tipo_despesa"),
        ("fact_despesas", fd, "sk_fornecedor", "dim_fornecedor"),
        ("fact_votacoes", fv, "sk_orgao", "dim_orgao"),
        ("fact_votacoes", fv, "sk_data", "dim_tempo"),
        ("fact_preco_fipe", fp, "sk_veiculo", "dim_veiculo"),
        ("fact_preco_fipe", fp, "id_referencia", "dim_referencia"),
        ("fact_clima_historico", fh, "sk_localidade", "dim_localidade"),
        ("fact_clima_historico", fh, "sk_data", "dim_tempo_clima"),
        ("fact_previsao_tempo", ff, "sk_localidade", "dim_localidade"),
        ("fact_previsao_tempo", ff, "sk_data", "dim_tempo_clima"),
        ("fact_qualidade_ar", fa, "sk_localidade", "dim_localidade"),
        ("fact_qualidade_ar", fa, "sk_data", "dim_tempo_clima"),
    ]
    return star_integrity(dims, refs)
