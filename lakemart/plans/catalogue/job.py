"""The catalogue job: crawl the landed list pages into one bronze table per endpoint (ids
above each endpoint's mark only), keep failed pages as dead letters, then publish the
current creature documents, the catalogue dimensions and the ability bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.catalogue import mart as c
from lakemart.plans.jobs import publish, read_dataset, report
from lakemart.sinks import control, tables
from lakemart.session import Tables

DATASETS = [
    "list_page_crawl", "page_dead_letters", "creature_current", "dim_creature", "dim_ability",
    "dim_location_area", "dim_nature", "creature_ability_bridge",
]


def load_endpoints(spark: SparkSession, items: DataFrame, warehouse: str, state: str) -> None:
    """Insert each endpoint's items above its stored mark, then store the largest id."""
    endpoints = sorted(r[0] for r in items.select("endpoint").distinct().collect())
    for endpoint in endpoints:
        process = f"list_{endpoint}"
        stored = control.read_state(spark, state, process)
        mark = stored["mark_id"] if stored and stored["mark_id"] is not None else None
        rows = items.filter(F.col("endpoint") == endpoint)
        if mark is not None:
            rows = rows.filter(F.col("id") > mark)
        path = f"{warehouse}/raw_{endpoint.replace('-', '_')}"
        tables.insert_new(spark, path, rows.select("id", "name"), ["id"])
        summary = tables.read(spark, path).agg(F.max("id").alias("m"), F.count(F.lit(1)).alias("n")).first()
        control.write_state(spark, state, process, mark_id=summary["m"], row_count=summary["n"])


def run(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    raw = Tables(spark, root)
    catalogue = c.CatalogueMart(raw.api_pages, raw.creatures)
    w, state = warehouse, f"{warehouse}/controle"
    publish(w, "list_page_crawl", catalogue.list_page_crawl)
    items = read_dataset(spark, w, "list_page_crawl")
    load_endpoints(spark, items, w, state)
    publish(w, "page_dead_letters", catalogue.page_dead_letters)
    publish(w, "creature_current", catalogue.creature_current)
    current = read_dataset(spark, w, "creature_current")
    publish(w, "dim_creature", c.dim_creature(current))
    publish(w, "dim_ability", c.dim_ability(items))
    publish(w, "dim_location_area", c.dim_location_area(items))
    publish(w, "dim_nature", catalogue.dim_nature)
    publish(w, "creature_ability_bridge", c.creature_ability_bridge(current))
    return report(spark, w, DATASETS)
