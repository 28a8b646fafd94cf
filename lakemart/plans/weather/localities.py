"""Cleaned places from the geocoder: the first search hit of each place, newest answer first.

Answers are merged into a raw table by hit id and the cleaned table is written from it. A stored
hit changes only for a newer answer, so the order in which answers are loaded doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import clean_text, split_zone
from lakemart.operators.dedupe import latest_slice
from lakemart.operators.quality import require_non_empty
from lakemart.plans.jobs import publish, read_dataset
from lakemart.plans.weather.geocode import SEARCH_SCHEMA
from lakemart.session import checkpoint_root
from lakemart.sinks import tables
from lakemart.sources.pages import OK, unanswered


def first_hits(answers: DataFrame) -> DataFrame:
    """The first hit of every answer with its place and time; searches without a hit give none."""
    hit = F.get(F.from_json("body", SEARCH_SCHEMA)["results"], 0).alias("hit")
    found = answers.filter(F.col("status") == OK).select("capital", "uf", "collected_at", hit)
    return found.filter(F.col("hit.id").isNotNull()).select("hit.*", "capital", "uf", "collected_at")


def newest_hits(hits: DataFrame) -> DataFrame:
    """One hit per id: that of the latest answer, for the smallest place among those that share it."""
    rest = [c for c in hits.columns if c != "id"]
    place = F.struct(F.col("capital").isNull(), "capital", F.col("uf").isNull(), "uf")
    newest = latest_slice(hits, ["id"], "collected_at").groupBy("id").agg(F.min_by(F.struct(*rest), place).alias("hit"))
    return newest.select("id", "hit.*")


def clean_localities(hits: DataFrame) -> DataFrame:
    """Typed places with trimmed texts and the time zone split into area and location."""
    area, location = split_zone("timezone")
    return hits.select(
        "id",
        clean_text("capital").alias("capital"),
        clean_text("uf", "upper").alias("uf"),
        clean_text("name").alias("name"),
        "latitude",
        "longitude",
        "elevation",
        area.alias("timezone_continente"),
        location.alias("timezone_estado"),
        "population",
        clean_text("admin1").alias("admin1"),
        "admin1_id",
        clean_text("admin2").alias("admin2"),
        "admin2_id",
        clean_text("country").alias("country"),
        clean_text("country_code", "upper").alias("country_code"),
        "country_id",
        clean_text("feature_code").alias("feature_code"),
    )


def load_localities(spark: SparkSession, answers: DataFrame, warehouse: str) -> DataFrame:
    """Merge a run's landed answers (``capital``, ``uf``, ``url``, ``status``, ``collected_at``, ``body``) and
    publish the cleaned places, which are returned. Searches that never answered become dead
    letters. A run without any hit fails before anything is written."""
    checkpoint_root(spark)
    hits = require_non_empty(first_hits(answers).checkpoint(), "geocoding result")
    tables.merge(spark, f"{warehouse}/raw_geocoding", hits, ["id"], newest_hits)
    publish(warehouse, "geocoding_dead_letters", unanswered(answers.withColumn("endpoint", F.lit("geocoding"))))
    publish(warehouse, "cleaned_geocoding_localidades", clean_localities(read_dataset(spark, warehouse, "raw_geocoding")))
    return read_dataset(spark, warehouse, "cleaned_geocoding_localidades")
