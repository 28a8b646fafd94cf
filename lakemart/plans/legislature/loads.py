"""Bronze loads of the legislature domain and the streaming refresh of its cleaned tables.

Loads are keyed (re-running one stores nothing twice) and advance their mark in the control
table only after the data commit. Marks come from the rows selected, so a load that stopped
between the two stores the mark when it runs again, though it then inserts nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import iso_timestamp
from lakemart.operators.incremental import after_id_mark, after_time_mark, default_time_mark
from lakemart.operators.history import load_history
from lakemart.plans.legislature.mart import (
    DEPUTY_CONTENT,
    DEPUTY_SCHEMA,
    PARTY_SCHEMA,
    VOTE_SCHEMA,
    clean_deputies,
    clean_parties,
    clean_votes,
    deputy_states,
    month_replaced_expenses,
)
from lakemart.sinks import control, tables
from lakemart.streaming.refresh import append_refresh, keyed_refresh

log = logging.getLogger(__name__)

DEPUTIES, VOTES, EXPENSES = "deputados", "votacoes", "despesas"
EXPENSE_MONTH = "mes_particao"


def load_deputies(spark: SparkSession, deputies: DataFrame, bronze: str, state: str, mark: int | None = None) -> DataFrame:
    """Append deputy rows above the id mark (exact repeats once), then store the new mark.

    Rows are inserted by (id, load time), so repeating the load after a crash stores
    nothing twice; columns new to the stored table are added by the append and read as
    null in older files. Returns the appended rows.
    """
    if mark is None:
        stored = control.read_state(spark, state, DEPUTIES)
        mark = stored["mark_id"] if stored and stored["mark_id"] is not None else 0
    batch = after_id_mark(deputies, "id", mark).distinct()
    appended = tables.insert_new(spark, bronze, batch, ["id", "data_ingestao"])
    newest = batch.agg(F.max("id")).first()[0]
    if newest is not None:
        control.write_state(spark, state, DEPUTIES, mark_id=newest, row_count=appended.count())
    return appended


def load_parties(spark: SparkSession, parties: DataFrame, bronze: str, state: str) -> DataFrame:
    """Append parties whose id is above the stored id mark, nested status values kept as
    JSON text, then store the new mark. New columns are added by the append."""
    from lakemart.operators.payloads import nested_to_json

    stored = control.read_state(spark, state, "partidos")
    mark = stored["mark_id"] if stored and stored["mark_id"] is not None else 0
    batch = nested_to_json(after_id_mark(parties, "id", mark).distinct())
    appended = tables.insert_new(spark, bronze, batch, ["id"])
    newest = batch.agg(F.max("id")).first()[0]
    if newest is not None:
        control.write_state(spark, state, "partidos", mark_id=newest, row_count=appended.count())
    return appended


def registration_time():
    return iso_timestamp("data_hora_registro")


def load_votes(
    spark: SparkSession,
    votes: DataFrame,
    bronze: str,
    state: str,
    as_of: dt.date = dt.date(2024, 12, 31),
    mark: dt.datetime | None = None,
) -> DataFrame:
    """Insert votes registered after the time mark (or with an unparsable time) by vote id.

    Every field stays text. The new mark is the latest parsable registration time loaded,
    never earlier than the old one. Approved and rejected counts of the batch are logged.
    """
    if mark is None:
        stored = control.read_state(spark, state, VOTES)
        mark = stored["mark_time"] if stored and stored["mark_time"] is not None else default_time_mark(as_of)
    batch = after_time_mark(votes, registration_time(), mark).dropDuplicates(["id"])
    appended = tables.insert_new(spark, bronze, batch, ["id"])
    newest = batch.agg(F.max(registration_time()).alias("m"), F.count(F.lit(1)).alias("n")).first()
    summary = appended.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.trim("aprovacao") == "1").alias("aprovadas"),
        F.count_if(F.trim("aprovacao") == "0").alias("rejeitadas"),
    ).first()
    log.info("votes loaded: %s (approved %s, rejected %s)", summary["n"], summary["aprovadas"], summary["rejeitadas"])
    if newest["n"]:
        control.write_state(spark, state, VOTES, mark_time=max(newest["m"] or mark, mark), row_count=summary["n"])
    return appended


def expense_month():
    """The partition of the bronze expenses that a row belongs to, such as ``2024-05``."""
    return F.format_string("%04d-%02d", "ano", "mes")


def replace_expense_months(spark: SparkSession, expenses: DataFrame, bronze: str, state: str) -> None:
    """Replace every deputy-month present in the fetched rows by its newest load, which may be
    the stored one: an older load that arrives late changes nothing.

    The table is partitioned by month and only the months fetched are rewritten; a rerun produces
    the same table. The month mark (first day of the latest month loaded) is stored afterwards.
    """
    batch = month_replaced_expenses(expenses).withColumn(EXPENSE_MONTH, expense_month())
    months = [r[0] for r in batch.select(EXPENSE_MONTH).distinct().collect()]
    if tables.exists_for_write(spark, bronze):
        stored = tables.read(spark, bronze).filter(F.col(EXPENSE_MONTH).isin(months))
        batch = month_replaced_expenses(stored.unionByName(batch))
    tables.replace_partitions(spark, bronze, batch, EXPENSE_MONTH, months)
    latest = tables.read(spark, bronze).agg(F.max(F.struct("ano", "mes")).alias("m"), F.count(F.lit(1)).alias("n")).first()
    if latest["m"] is not None:
        first_day = dt.datetime(int(latest["m"]["ano"]), int(latest["m"]["mes"]), 1)
        control.write_state(spark, state, EXPENSES, mark_time=first_day, row_count=latest["n"])


def refresh_cleaned_deputies(spark: SparkSession, bronze: str, target: str, checkpoint: str) -> None:
    append_refresh(spark, bronze, DEPUTY_SCHEMA, clean_deputies, target, checkpoint)


def refresh_cleaned_parties(spark: SparkSession, source: str, target: str, checkpoint: str) -> None:
    append_refresh(spark, source, PARTY_SCHEMA, clean_parties, target, checkpoint)


def refresh_cleaned_votes(spark: SparkSession, bronze: str, target: str, checkpoint: str) -> None:
    keyed_refresh(spark, bronze, VOTE_SCHEMA, lambda df: clean_votes(df, one_per_id=False), target, checkpoint, ["id"])


def load_deputy_history(spark: SparkSession, deputies: DataFrame, path: str) -> None:
    """Bring the stored history of deputies up to date with newly loaded rows."""
    load_history(spark, path, deputy_states(deputies), "id", "data_ingestao", DEPUTY_CONTENT)
