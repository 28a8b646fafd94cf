"""The lists of the catalogue whose pages are linked by opaque cursors, and the documents behind them.

A run works on landed responses, whether ``fetch_linked_pages`` has just landed them or they were
recorded before. Items are inserted by id into one table per list. What never answered is kept
as dead letters, which the next run asks again whatever the marks say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import slug_to_snake
from lakemart.operators.quality import conform
from lakemart.plans.catalogue.mart import PAGE_SCHEMA
from lakemart.plans.jobs import publish, read_dataset
from lakemart.session import checkpoint_root
from lakemart.sinks import control, tables
from lakemart.sources.fetch import Transport, fetch_linked_pages
from lakemart.sources.pages import OK, listed_items, responses, unanswered

#: The geocoder answers searches, not lists.
NO_LIST = "geocoding"
DIMENSIONS = {"dim_item": "item", "dim_location": "location", "dim_growth_rate": "growth-rate"}
VERSION = "id BIGINT, name STRING, version_group STRUCT<name: STRING>"


def list_responses(landed: DataFrame) -> DataFrame:
    """Landed responses of lists and their items, without the geocoder's."""
    return conform(landed, PAGE_SCHEMA).filter(F.col("endpoint") != NO_LIST)


def catalogue_items(pages: DataFrame) -> DataFrame:
    """(``endpoint``, ``id``, ``name``, ``url``) of every listed item, as often as it is listed."""
    return listed_items(responses(pages), ~F.col("url").contains("cursor="))


def named_items(items: DataFrame) -> DataFrame:
    """One row per list and id; of several names the smallest counts, and places are spelt with ``_``."""
    name = F.when(F.col("endpoint") == "location", slug_to_snake("name")).otherwise(F.col("name"))
    return items.groupBy("endpoint", "id").agg(F.min(name).alias("nome"))


def fetch_lists(
    spark: SparkSession, warehouse: str, starts: DataFrame, transport: Transport, landed: str, **options
) -> DataFrame:
    """Walk every list from its first page (``endpoint``, ``url``), ask the dead letters of the last run
    again, and append all responses to the ``landed`` table, which is returned."""
    checkpoint_root(spark)
    found = fetch_linked_pages(starts.select("endpoint", "url"), "url", transport, keep=["endpoint"], **options)
    if tables.exists(spark, f"{warehouse}/dead_letters"):
        again = read_dataset(spark, warehouse, "dead_letters").select("endpoint", "url")
        # A list page that failed is walked on from there; an item's document has no next page.
        found = found.unionByName(fetch_linked_pages(again, "url", transport, keep=["endpoint"], **options))
    rows = found.select("endpoint", "url", "status", F.col("attempts").alias("attempt"), "collected_at", "body").checkpoint()
    tables.append(rows, landed)
    return tables.read(spark, landed)


def load_lists(spark: SparkSession, landed: DataFrame, warehouse: str) -> DataFrame:
    """Load all lists: a table per list with unseen ids inserted, its largest id as mark after that, the
    dead letters, and the item, location and growth-rate dimensions. Returns all stored items."""
    pages, state = list_responses(landed), f"{warehouse}/controle"
    items = named_items(catalogue_items(pages)).checkpoint()
    endpoints = sorted(r[0] for r in items.select("endpoint").distinct().collect())
    stored = items.limit(0)
    marks = []
    for endpoint in endpoints:  # one for each list of the API
        path = f"{warehouse}/raw_{endpoint.replace('-', '_')}"
        tables.insert_new(spark, path, items.filter(F.col("endpoint") == endpoint).select("id", "nome"), ["id"])
        rows = tables.read(spark, path).select(F.lit(endpoint).alias("endpoint"), "id", "nome")
        stored = stored.unionByName(rows)
        mark, n = rows.agg(F.max("id"), F.count("*")).first()
        marks.append({"process": f"list_{endpoint}", "mark_id": mark, "row_count": n})
    control.write_states(spark, state, marks)
    publish(warehouse, "dead_letters", unanswered(pages))
    for name, endpoint in DIMENSIONS.items():
        key = endpoint.replace("-", "_")
        rows = stored.filter(F.col("endpoint") == endpoint).select(F.col("id").alias(f"id_{key}"), F.col("nome").alias(f"nome_{key}"))
        publish(warehouse, name, rows)
    return stored


def load_version_details(spark: SparkSession, landed: DataFrame, warehouse: str) -> DataFrame:
    """Store the game version in the detail document of every listed version; returns all stored ones.

    Versions are inserted by id, whatever ids are stored already, so a document that answers late
    is added then. Listed versions without a document are kept as dead letters to ask again.
    """
    bare = lambda c: F.regexp_replace(c, "/+$", "")
    pages = list_responses(landed)
    listed = catalogue_items(pages.filter(F.col("endpoint") == "version")).select(bare("url").alias("own")).distinct().checkpoint()
    answers = pages.filter(F.col("status") == OK).groupBy(bare("url").alias("own")).agg(
        F.max_by(F.struct("body", "collected_at"), "collected_at").alias("r")
    )
    document = F.from_json("r.body", VERSION).alias("doc")
    found = listed.join(answers, "own", "left").select("own", "r.collected_at", document).checkpoint()
    versions = found.filter(F.col("doc.id").isNotNull()).groupBy(F.col("doc.id").alias("id_version")).agg(
        F.max_by("doc", F.struct("collected_at", "own")).alias("doc")
    )
    rows = versions.select("id_version", F.col("doc.name").alias("version_name"), F.col("doc.version_group.name").alias("version_group"))
    path = f"{warehouse}/raw_version_details"
    tables.insert_new(spark, path, rows, ["id_version"])
    publish(warehouse, "version_dead_letters", found.filter(F.col("collected_at").isNull()).select(F.col("own").alias("url")))
    return tables.read(spark, path)
