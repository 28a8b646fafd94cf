"""Loading creature detail documents: the ids come from the crawled list pages, each detail
is fetched inside executors, and only ids above the stored mark are asked for."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.operators.incremental import after_id_mark
from lakemart.sinks import control, tables
from lakemart.sources.fetch import Transport, fetch_details

# A creature detail document as the API returns it.
DETAIL_SCHEMA = (
    "id BIGINT, name STRING, is_default BOOLEAN, species_id BIGINT, base_experience BIGINT, height BIGINT, "
    "weight BIGINT, stats ARRAY<STRUCT<stat_name: STRING, base_stat: INT>>, "
    "types ARRAY<STRUCT<slot: INT, type_name: STRING>>, "
    "abilities ARRAY<STRUCT<ability_id: BIGINT, ability_name: STRING, is_hidden: BOOLEAN, slot: INT>>, "
    "egg_groups ARRAY<STRUCT<id: BIGINT, name: STRING>>, gender_rate INT, location_area_ids ARRAY<BIGINT>"
)
PROCESS = "creature_details"


def detail_requests(items: DataFrame, base_url: str) -> DataFrame:
    """One detail request per crawled creature id."""
    creatures = items.filter(F.col("endpoint") == "creature").select(F.col("id").alias("item_id")).distinct()
    return creatures.select("item_id", F.format_string(f"{base_url.rstrip('/')}/creature/%d/", "item_id").alias("url"))


def load_creature_details(
    spark: SparkSession,
    items: DataFrame,
    transport: Transport,
    bronze: str,
    dead_letters: str,
    state: str,
    at: dt.datetime,
    base_url: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    **options,
) -> DataFrame:
    """Fetch and store the details of listed creatures above the id mark; returns the
    inserted documents. Failed fetches are kept as dead letters, and the mark stays below the
    smallest failed id, so that the next run asks for it again."""
    stored = control.read_state(spark, state, PROCESS)
    mark = stored["mark_id"] if stored and stored["mark_id"] is not None else None
    requests = after_id_mark(detail_requests(items, base_url), "item_id", mark)
    if prepare is not None:
        requests = prepare(requests)
    docs, dead = fetch_details(requests, "url", transport, DETAIL_SCHEMA, keep=["item_id"], **options)
    columns = T.DataType.fromDDL(DETAIL_SCHEMA).fieldNames()
    rows = docs.filter(F.col("id").isNotNull()).select(*columns, F.lit(at).cast("timestamp_ntz").alias("fetched_at"))
    inserted = tables.insert_new(spark, bronze, rows, ["id"])
    tables.append(dead, dead_letters)
    newest, failed = rows.agg(F.max("id")).first()[0], dead.agg(F.min("item_id")).first()[0]
    if newest is not None:
        reached = max(newest, mark or 0)
        reached = reached if failed is None else min(reached, failed - 1)
        control.write_state(spark, state, PROCESS, mark_id=reached, row_count=inserted.count())
    return inserted
