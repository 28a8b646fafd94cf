"""Geocoding places: one search request per (place name, state), first hit kept, upserted
on the hit id into the geocoding table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.payloads import drop_all_null_columns, first_match
from lakemart.sinks import tables
from lakemart.sources.fetch import Transport, fetch_per_row, split_failures

SEARCH_SCHEMA = (
    "results ARRAY<STRUCT<id: BIGINT, name: STRING, latitude: DOUBLE, longitude: DOUBLE, elevation: DOUBLE, "
    "feature_code: STRING, country_code: STRING, country: STRING, country_id: BIGINT, population: BIGINT, "
    "timezone: STRING, admin1: STRING, admin1_id: BIGINT, admin2: STRING, admin2_id: BIGINT>>"
)
GEOCODING_COLUMNS = (
    "id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, elevation DOUBLE, feature_code STRING, "
    "country_code STRING, country STRING, country_id BIGINT, population BIGINT, timezone STRING, admin1 STRING, "
    "admin1_id BIGINT, admin2 STRING, admin2_id BIGINT, capital_consulta STRING, uf_consulta STRING"
)


def search_url(name_col: str = "capital") -> F.Column:
    return F.concat(F.lit("https://geocoding.example.test/v1/search?count=1&name="), F.url_encode(F.col(name_col)))


def geocode(spark: SparkSession, places: DataFrame, transport: Transport, target: str) -> DataFrame:
    """Search each distinct (capital, uf), keep the first hit and upsert it on its id.

    Columns with no value in this batch are dropped (as the loaded payload would lack
    them) and the batch is conformed back to the table's columns before the merge, so the
    merge schema never varies between batches. Returns the stored table.
    """
    requests = places.dropDuplicates(["capital", "uf"]).withColumn("url", search_url())
    responses, _dead = split_failures(fetch_per_row(requests, "url", transport, keep=["capital", "uf"]))
    hits = first_match(responses.withColumn("_r", F.from_json("body", SEARCH_SCHEMA)["results"]), "_r")
    rows = hits.select("_hit.*", F.col("capital").alias("capital_consulta"), F.col("uf").alias("uf_consulta"))
    rows = drop_all_null_columns(rows).filter(F.col("id").isNotNull()).dropDuplicates(["id"])
    expected = [c.strip().split(" ")[0] for c in GEOCODING_COLUMNS.split(",")]
    types = dict(c.strip().split(" ", 1) for c in GEOCODING_COLUMNS.split(","))
    conformed = rows.select(
        *[(F.col(c) if c in rows.columns else F.lit(None)).cast(types[c]).alias(c) for c in expected]
    )
    tables.upsert(spark, target, conformed, ["id"])
    return tables.read(spark, target)
