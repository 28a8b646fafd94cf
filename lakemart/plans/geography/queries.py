"""Analytical queries over the flattened geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.plans.geography.mart import GeographyMart


def _ratio(num: str, den: str, scale_by: int = 1):
    """``num * scale_by / den`` in exact decimal arithmetic, rounded half-up to 2 places."""
    n = F.col(num).cast("decimal(20,0)") * F.lit(scale_by)
    return F.round(F.try_divide(n, F.col(den).cast("decimal(20,0)")), 2).cast("decimal(38,2)")


def _located(mart: GeographyMart) -> DataFrame:
    return mart.cleaned_municipios.filter(F.col("regiao_id").isNotNull() & F.col("uf_id").isNotNull())


def region_summary(mart: GeographyMart) -> DataFrame:
    """States, municipalities and the sorted list of state codes per region."""
    grouped = _located(mart).groupBy("regiao_id").agg(
        F.mode("regiao_nome", True).alias("regiao"),
        F.count_distinct("uf_id").alias("qtd_estados"),
        F.count_distinct("id").alias("qtd_municipios"),
        F.array_join(F.array_sort(F.collect_set("uf_sigla")), ", ").alias("siglas_estados"),
    )
    return grouped.select(
        "regiao_id", "regiao", F.col("qtd_estados").cast("bigint"), F.col("qtd_municipios").cast("bigint"), "siglas_estados"
    )


def top_states(mart: GeographyMart, k: int = 10) -> DataFrame:
    """States with most municipalities (zero included) and their share of all municipalities."""
    towns = mart.cleaned_municipios
    total = towns.count()
    per_state = towns.filter(F.col("uf_id").isNotNull()).groupBy(F.col("uf_id").alias("id_estado")).agg(
        F.count(F.lit(1)).alias("qtd_municipios")
    )
    states = mart.dim_estado.join(per_state, "id_estado", "left").fillna(0, ["qtd_municipios"])
    out = states.select(
        F.col("sigla_estado").alias("uf"),
        F.col("nome_estado").alias("estado"),
        F.col("nome_regiao").alias("regiao"),
        F.col("qtd_municipios").cast("bigint"),
        F.round(
            F.try_divide(F.col("qtd_municipios").cast("decimal(20,0)") * 100, F.lit(total).cast("decimal(20,0)")), 2
        ).cast("decimal(38,2)").alias("percentual_total"),
    )
    return out.orderBy(F.desc("qtd_municipios"), F.asc("uf")).limit(k)


def metro_members(mart: GeographyMart) -> DataFrame:
    """Member count and member names per metropolitan area and member state.

    A group's name list is bounded by the members of one area in one state.
    """
    towns = mart.cleaned_municipios.select(F.col("id").alias("id_municipio"), F.col("nome").alias("_nome"), F.col("uf_sigla").alias("uf"))
    areas = mart.cleaned_regioes_metropolitanas.select(F.col("id").alias("id_regiao_metropolitana"), F.col("nome").alias("regiao_metropolitana"))
    joined = mart.metro_bridge.join(towns, "id_municipio").join(areas, "id_regiao_metropolitana")
    grouped = joined.groupBy("id_regiao_metropolitana", "uf").agg(
        F.first("regiao_metropolitana").alias("regiao_metropolitana"),
        F.count_distinct("id_municipio").alias("qtd_municipios"),
        F.array_sort(F.collect_set(F.struct("_nome", "id_municipio"))).alias("_members"),
    )
    return grouped.select(
        F.col("id_regiao_metropolitana").alias("id"),
        "regiao_metropolitana",
        "uf",
        F.col("qtd_municipios").cast("bigint"),
        F.array_join(F.transform("_members", lambda m: m["_nome"]), ", ").alias("municipios"),
    )


def hierarchy_comparison(mart: GeographyMart) -> DataFrame:
    """Distinct names per state at the four intermediate levels of both divisions."""
    towns = mart.cleaned_municipios.filter(F.col("uf_sigla").isNotNull())
    grouped = towns.groupBy(F.col("uf_sigla").alias("uf")).agg(
        F.count_distinct("microrregiao_nome").alias("qtd_microrregioes"),
        F.count_distinct("mesorregiao_nome").alias("qtd_mesorregioes"),
        F.count_distinct("regiao_imediata_nome").alias("qtd_regioes_imediatas"),
        F.count_distinct("regiao_intermediaria_nome").alias("qtd_regioes_intermediarias"),
    )
    return grouped.select("uf", *[F.col(c).cast("bigint") for c in grouped.columns[1:]])


def municipality_density(mart: GeographyMart) -> DataFrame:
    """Municipalities per state and national share, by region.

    The share's denominator is a total over the per-region rows (one per region), taken
    with an unpartitioned window over that small result.
    """
    grouped = _located(mart).groupBy("regiao_id").agg(
        F.mode("regiao_nome", True).alias("regiao"),
        F.count_distinct("uf_id").alias("qtd_estados"),
        F.count_distinct("id").alias("qtd_municipios"),
    )
    with_total = grouped.withColumn("_all", F.sum("qtd_municipios").over(Window.partitionBy()))
    return with_total.select(
        "regiao_id",
        "regiao",
        F.col("qtd_estados").cast("bigint"),
        F.col("qtd_municipios").cast("bigint"),
        _ratio("qtd_municipios", "qtd_estados").alias("municipios_por_estado"),
        _ratio("qtd_municipios", "_all", 100).alias("percentual_brasil"),
    )


def place_lookup(mart: GeographyMart, termo: str) -> DataFrame:
    """The municipality with the smallest id whose name contains ``termo`` (case-folded)."""
    hits = mart.cleaned_municipios.filter(F.lower("nome").contains(termo.lower()))
    return hits.orderBy("id").limit(1).select(
        F.col("id").alias("codigo"),
        F.col("nome").alias("municipio"),
        F.col("uf_sigla").alias("uf"),
        F.col("uf_nome").alias("estado"),
        F.col("regiao_nome").alias("regiao"),
        F.col("microrregiao_nome").alias("microrregiao"),
        F.col("mesorregiao_nome").alias("mesorregiao"),
        F.col("regiao_imediata_nome").alias("regiao_imediata"),
        F.col("regiao_intermediaria_nome").alias("regiao_intermediaria"),
    )


def town_changes(mart: GeographyMart) -> DataFrame:
    """Towns with more than one stored version: how many versions, whether the name or the
    micro-region changed, and whether content came back to an earlier state (a revert)."""
    log = mart.town_version_log.select(
        "id",
        F.trim("nome").alias("nome"),
        F.from_json("microrregiao", "id BIGINT")["id"].alias("micro_id"),
        "hash_registro",
    )
    grouped = log.groupBy("id").agg(
        F.count(F.lit(1)).alias("qtd_versoes"),
        F.count_distinct("nome").alias("_names"),
        F.count_distinct("micro_id").alias("_micros"),
        F.count_distinct("hash_registro").alias("_contents"),
    )
    return grouped.filter(F.col("qtd_versoes") > 1).select(
        "id",
        F.col("qtd_versoes").cast("bigint"),
        (F.col("_names") > 1).alias("renomeado"),
        (F.col("_micros") > 1).alias("mudou_microrregiao"),
        (F.col("_contents") < F.col("qtd_versoes")).alias("reverteu"),
    )
