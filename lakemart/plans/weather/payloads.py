"""Decoding daily weather payloads: header fields plus a ``daily`` object of parallel
arrays become one row per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import iso_date
from lakemart.operators.payloads import zip_series
from lakemart.plans.weather.mart import DAILY_MEASURES
from lakemart.session import checkpoint_root

HEADER = ["uf", "capital", "latitude", "longitude", "elevation", "timezone"]
DAILY_PAYLOAD_SCHEMA = (
    "latitude DOUBLE, longitude DOUBLE, elevation DOUBLE, timezone STRING, uf STRING, capital STRING, "
    "daily STRUCT<time: ARRAY<STRING>, weather_code: ARRAY<BIGINT>, "
    + ", ".join(f"{m}: ARRAY<DOUBLE>" for m in DAILY_MEASURES)
    + ">"
)
MEASURES = ["weather_code", *DAILY_MEASURES]


def decode_daily(payloads: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of ``daily.time``, header repeated, each measure at the same
    position (null where the element is null or the measure's array is absent)."""
    parsed = payloads.select(F.from_json(body, DAILY_PAYLOAD_SCHEMA).alias("p")).select("p.*")
    return zip_series(parsed, "daily", "time", MEASURES, HEADER)


def load_daily_payloads(
    spark,
    places: DataFrame,
    transport,
    landing: str,
    bronze: str,
    state: str,
    base_url: str,
    prepare=None,
    **options,
) -> DataFrame:
    """Fetch one daily payload per place inside executors, land the responses untouched
    (partitioned by collection day), decode from the landed files, and upsert the rows on
    (latitude, longitude, time) into the month-partitioned bronze table.

    Decoding reads the landed copy, never the fetch itself, so a re-executed task cannot
    fetch twice into the table; of the landed files only those of this run's days are read. Failed
    responses are kept as dead letters beside the landed ones. ``prepare`` may add columns and rows to the requests; with a
    column ``fetched_at``, as for recorded responses, that is their collection time. Where
    several responses hold a day, the newest one counts. Returns the decoded rows of this load.
    """
    from lakemart.plans.weather.job import MONTH
    from lakemart.plans.weather.mart import SERIES_KEY, latest_fetch
    from lakemart.sinks import control, tables
    from lakemart.sources.fetch import fetch_per_row, split_failures
    from lakemart.sources.landed import land_responses

    url = F.format_string(
        f"{base_url.rstrip('/')}/forecast?latitude=%s&longitude=%s&daily=weather_code,temperature_2m_max,"
        "temperature_2m_min,temperature_2m_mean,precipitation_sum,wind_speed_10m_max&past_days=30",
        F.col("latitude").cast("string"), F.col("longitude").cast("string"),
    )
    requests = places.select("uf", "capital", "latitude", "longitude", url.alias("url"))
    if prepare is not None:
        requests = prepare(requests)
    recorded = [c for c in requests.columns if c == "fetched_at"]
    checkpoint_root(spark)
    responses = fetch_per_row(requests, "url", transport, keep=["uf", "capital", *recorded], **options).checkpoint()
    ok, dead = split_failures(responses)
    tables.append(dead, f"{landing.rstrip('/')}_dead_letters")
    if recorded:
        ok = ok.withColumn("collected_at", F.col("fetched_at"))
    land_responses(ok.select("uf", "capital", "url", "status", "body", "collected_at"), landing)
    landed = spark.read.schema(
        "uf STRING, capital STRING, url STRING, status BIGINT, body STRING, collected_at TIMESTAMP_NTZ, dia_coleta DATE"
    ).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(landing)
    days = [r[0] for r in ok.select(F.to_date("collected_at")).distinct().collect()]
    batch = latest_fetch(decode_with_time(landed.filter(F.col("dia_coleta").isin(days))))
    tables.upsert_partitioned(spark, bronze, batch, SERIES_KEY, MONTH, F.substring("time", 1, 7))
    summary = tables.read(spark, bronze).agg(F.max(iso_date("time")).cast("timestamp_ntz").alias("t"), F.count(F.lit(1)).alias("n")).first()
    control.write_state(spark, state, "historical_weather", mark_time=summary["t"], row_count=summary["n"])
    return batch


def decode_with_time(landed: DataFrame, body: str = "body") -> DataFrame:
    """Decode landed payloads, keeping each payload's collection time as ``fetched_at``."""
    parsed = landed.select(F.from_json(body, DAILY_PAYLOAD_SCHEMA).alias("p"), F.col("collected_at").alias("fetched_at"))
    return zip_series(parsed.select("p.*", "fetched_at"), "daily", "time", MEASURES, [*HEADER, "fetched_at"]).select(
        *HEADER, "time", *MEASURES, "fetched_at"
    )
