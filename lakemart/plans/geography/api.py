"""Entry points of the geography domain: each takes a session and the folder holding the raw
``town_snapshots`` and ``metro_areas`` tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans.geography import queries as q
from lakemart.plans.geography.mart import GeographyMart, clean_districts, clean_subdistricts, grouping_members
from lakemart.session import Tables

# Search text used by the lookup entry point when none is given.
DEFAULT_SEARCH = "santa"


def mart(spark: SparkSession, root: str) -> GeographyMart:
    t = Tables(spark, root)
    return GeographyMart(t.town_snapshots, t.metro_areas)


def town_version_log(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).town_version_log


def town_current(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).town_current


def cleaned_municipios(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).cleaned_municipios


def dim_municipio(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_municipio


def regional_levels(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).regional_levels


def cleaned_distritos(spark: SparkSession, root: str) -> DataFrame:
    return clean_districts(Tables(spark, root).district_snapshots)


def cleaned_subdistritos(spark: SparkSession, root: str) -> DataFrame:
    return clean_subdistricts(Tables(spark, root).district_snapshots)


def regional_grouping_members(spark: SparkSession, root: str) -> DataFrame:
    return grouping_members(Tables(spark, root).regional_groupings)


def dim_estado(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_estado


def dim_regiao(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_regiao


def cleaned_regioes_metropolitanas(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).cleaned_regioes_metropolitanas


def metro_bridge(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).metro_bridge


def snapshot_load_summary(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).snapshot_load_summary


def region_summary(spark: SparkSession, root: str) -> DataFrame:
    return q.region_summary(mart(spark, root))


def top_states(spark: SparkSession, root: str) -> DataFrame:
    return q.top_states(mart(spark, root))


def metro_members(spark: SparkSession, root: str) -> DataFrame:
    return q.metro_members(mart(spark, root))


def hierarchy_comparison(spark: SparkSession, root: str) -> DataFrame:
    return q.hierarchy_comparison(mart(spark, root))


def municipality_density(spark: SparkSession, root: str) -> DataFrame:
    return q.municipality_density(mart(spark, root))


def place_lookup(spark: SparkSession, root: str, termo: str = DEFAULT_SEARCH) -> DataFrame:
    return q.place_lookup(mart(spark, root), termo)


def geography_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole geography job into a fresh warehouse folder; one row per written dataset."""
    from lakemart.plans.geography import job
    from lakemart.session import run_folder

    return job.run(spark, root, run_folder(spark, "geography_job"))


def town_changes(spark: SparkSession, root: str) -> DataFrame:
    return q.town_changes(mart(spark, root))
