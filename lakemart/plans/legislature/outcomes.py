"""What a load of expenses got and lost, page by page, and what the next one has to ask.

The log of requests has a row per attempt. Its latest attempt decides a page's outcome. From the
lost pages follow the dead letters, the month mark and the next work list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.incremental import month_work_list
from lakemart.plans.legislature.fetching import MONTH, NO_EXPENSES, PROCESS
from lakemart.sinks import control, tables
from lakemart.sources.fetch import OK

PAGE = [*MONTH, "pagina"]


def lost_pages(log: DataFrame) -> DataFrame:
    """(deputy-month, ``pagina``, ``ultimo_status``) of every page that a deputy-month has and the load lacks.

    Page 1's latest answer names the number of pages; without one there is a single page. A page
    that was never asked has no status.
    """
    newest = log.groupBy(*PAGE).agg(F.max_by(F.struct("status", "paginas"), "requested_at").alias("r"))
    outcomes = newest.select(*PAGE, "r.*")
    pages = F.greatest(F.max(F.when(F.col("pagina") == 1, F.col("paginas"))), F.lit(1))
    expected = outcomes.groupBy(*MONTH).agg(pages.alias("n")).select(*MONTH, F.explode(F.sequence(F.lit(1), "n")).alias("pagina"))
    found = expected.join(outcomes.select(*PAGE, F.col("status").alias("ultimo_status")), PAGE, "left")
    return found.filter(~F.coalesce(F.col("ultimo_status").isin(OK, NO_EXPENSES), F.lit(False)))


def month_mark(log: DataFrame, lost: DataFrame) -> dt.date | None:
    """First day of the earliest month that lost a page, or of the latest one asked if none did."""
    month = lost.agg(F.min(F.struct("ano", "mes"))).first()[0] or log.agg(F.max(F.struct("ano", "mes"))).first()[0]
    return month and dt.date(month["ano"], month["mes"], 1)


def record_outcomes(spark: SparkSession, log: DataFrame, dead_letters: str, state: str) -> None:
    """Store a load's lost pages as dead letters, then its month mark. Called after the expenses are
    stored, so a load that stops before is asked again from the old mark."""
    tables.overwrite(lost_pages(log), dead_letters)
    lost = tables.read(spark, dead_letters)
    mark = month_mark(log, lost)
    if mark is not None:
        status = control.SUCCESS if lost.isEmpty() else control.FAILED
        control.write_state(spark, state, PROCESS, mark_time=dt.datetime(mark.year, mark.month, 1), status=status)


def next_requests(spark: SparkSession, deputies: DataFrame, log: DataFrame, dead_letters: str, state: str, as_of: dt.date) -> DataFrame:
    """The deputy-months that the next run asks: all deputies from the stored mark's month through that
    of ``as_of``, and every other one with a dead letter; with their lost pages and attempts so far."""
    stored = control.read_state(spark, state, PROCESS)
    mark = stored and stored["mark_time"].date()
    lost = tables.read(spark, dead_letters).groupBy(*MONTH).agg(F.count("*").alias("paginas_perdidas"))
    tried = log.select(*PAGE, "requested_at").distinct().groupBy(*MONTH).agg(F.count("*").alias("tentativas"))
    asked = month_work_list(deputies, "id", as_of, mark).unionByName(lost.select(*MONTH)).distinct()
    found = asked.join(lost, MONTH, "left").join(tried, MONTH, "left").fillna(0, ["paginas_perdidas", "tentativas"])
    return found.select(
        "id_deputado",
        F.col("ano").cast("int"),
        F.col("mes").cast("int"),
        F.lit(mark).cast("date").alias("marca"),
        "paginas_perdidas",
        "tentativas",
    )
