"""All marts as they stood at a past moment, rebuilt from the raw loads received until then.

For audits and recovery. The rows received by then are first set aside, so a run that stops goes on
with the same rows although loads continue. Everything is written under a folder of its own; current
tables, marks and stream checkpoints are neither read nor changed.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.geography import job as geography
from lakemart.plans.legislature import job as legislature
from lakemart.plans.vehicles import job as vehicles
from lakemart.plans.weather import job as weather
from lakemart.session import Tables, run_folder
from lakemart.sinks import tables

#: When a raw table's rows were received; tables without such a column count whole.
LOAD_TIMES = {
    "deputies": "data_ingestao",
    "parties": None,
    "expenses": "data_ingestao",
    "votes": None,
    "vehicle_prices": "dt_ingestao",
    "weather_daily": "fetched_at",
    "forecasts": "fetched_at",
    "air_quality": "fetched_at",
    "town_snapshots": "data_ingestao",
    "metro_areas": "data_ingestao",
}
JOBS = {
    "legislature": legislature.run,
    "vehicles": vehicles.run,
    "weather": partial(weather.run, allow_empty=True),
    "geography": partial(geography.run, allow_empty=True),
}


def set_aside(spark: SparkSession, root: str, folder: str, momento: dt.datetime) -> None:
    """Copy the rows received up to ``momento`` to ``folder``; tables copied whole before are left alone."""
    raw = Tables(spark, root)
    for name, received in LOAD_TIMES.items():
        path = f"{folder}/{name}.parquet"
        if not tables.exists(spark, path):
            rows = getattr(raw, name)
            tables.overwrite(rows if received is None else rows.filter(F.col(received) <= F.lit(momento)), path)


def run(spark: SparkSession, root: str, warehouse: str, momento: dt.datetime) -> DataFrame:
    """Run the four jobs over the rows received up to ``momento``; one row per dataset they write."""
    received = f"{warehouse}/received"
    set_aside(spark, root, received, momento)
    return reduce(DataFrame.unionByName, [job(spark, received, f"{warehouse}/{domain}") for domain, job in JOBS.items()])


def marts_as_of_job(spark: SparkSession, root: str, momento: dt.datetime = dt.datetime(2024, 10, 31, 23, 59, 59)) -> DataFrame:
    """The marts as of ``momento`` in a fresh warehouse folder."""
    return run(spark, root, run_folder(spark, "marts_as_of_job"), momento)
