"""Entry points of the catalogue domain: each takes a session and the folder holding the raw
``api_pages`` and ``creatures`` tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans.catalogue import queries as q
from lakemart.plans.catalogue.mart import CatalogueMart
from lakemart.session import Tables


def mart(spark: SparkSession, root: str) -> CatalogueMart:
    t = Tables(spark, root)
    return CatalogueMart(t.api_pages, t.creatures)


def list_page_crawl(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).list_page_crawl


def page_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).page_dead_letters


def creature_current(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).creature_current


def dim_creature(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_creature


def dim_ability(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_ability


def dim_location_area(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_location_area


def dim_nature(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_nature


def creature_ability_bridge(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).creature_ability_bridge


def strongest(spark: SparkSession, root: str) -> DataFrame:
    return q.strongest(mart(spark, root))


def type_distribution(spark: SparkSession, root: str) -> DataFrame:
    return q.type_distribution(mart(spark, root))


def rarity(spark: SparkSession, root: str) -> DataFrame:
    return q.rarity(mart(spark, root))


def nature_fit(spark: SparkSession, root: str) -> DataFrame:
    return q.nature_fit(mart(spark, root))


def breeding_pairs(spark: SparkSession, root: str) -> DataFrame:
    return q.breeding_pairs(mart(spark, root))


def stats_by_generation(spark: SparkSession, root: str) -> DataFrame:
    return q.stats_by_generation(mart(spark, root))


def common_abilities(spark: SparkSession, root: str) -> DataFrame:
    return q.common_abilities(mart(spark, root))


def catalogue_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole catalogue job into a fresh warehouse folder; one row per written dataset."""
    from lakemart.plans.catalogue import job
    from lakemart.session import run_folder

    return job.run(spark, root, run_folder(spark, "catalogue_job"))


def raw_response_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every page response untouched, partitioned by collection day, and read it back."""
    from lakemart.operators.quality import conform
    from lakemart.plans.catalogue.mart import PAGE_SCHEMA
    from lakemart.session import run_folder
    from lakemart.sources.landed import land_responses, read_responses

    folder = f"{run_folder(spark, 'raw_response_landing')}/landed"
    land_responses(conform(Tables(spark, root).api_pages, PAGE_SCHEMA), folder)
    return read_responses(spark, folder, PAGE_SCHEMA)


def catalogue_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every cursor-linked list from its landed pages into fresh tables; all items stored."""
    from lakemart.plans.catalogue.lists import load_lists
    from lakemart.session import run_folder

    return load_lists(spark, Tables(spark, root).landed_responses, run_folder(spark, "catalogue_lists_job"))


def version_details_load(spark: SparkSession, root: str) -> DataFrame:
    """Store the detail documents of all listed game versions in a fresh table and read it back."""
    from lakemart.plans.catalogue.lists import load_version_details
    from lakemart.session import run_folder

    return load_version_details(spark, Tables(spark, root).landed_responses, run_folder(spark, "version_details_load"))
