"""Loads that are stopped or meet failing requests end with the same tables as clean runs."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakemart.functions.numbers import rounded_ratio
from lakemart.plans.catalogue.fetching import load_creature_details
from lakemart.plans.legislature.fetching import load_vote_pages, vote_windows
from lakemart.sinks import control, tables


def test_ratio_is_rounded_once(spark):
    rows = [("12344999.70", "100000000.00"), ("10051.50", "1000100.00"), ("-1.00", "800.00"), ("1.00", "-300.00"), ("5.00", "0.00"), (None, "1.00")]
    rows = [(a and Decimal(a), Decimal(b)) for a, b in rows]
    frame = spark.createDataFrame(rows, "a decimal(25,2), b decimal(25,2)")
    found = [r[0] for r in frame.select(rounded_ratio(F.col("a") * 100, F.col("b"))).collect()]
    assert found == [Decimal("12.34"), Decimal("1.01"), Decimal("-0.13"), Decimal("-0.33"), None, None]


def test_replacement_stopped_halfway_is_finished_by_the_next_change(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/t"
    frame = lambda *rows: spark.createDataFrame(rows, "id int, v string")
    tables.upsert(spark, path, frame((1, "a"), (2, "b")), ["id"])
    publish = tables.overwrite

    def stop_after_emptying(df, target, *args, **options):
        publish(df.limit(0), target)
        raise RuntimeError("stopped")

    monkeypatch.setattr(tables, "overwrite", stop_after_emptying)
    with pytest.raises(RuntimeError):
        tables.upsert(spark, path, frame((2, "c"), (3, "d")), ["id"])
    monkeypatch.setattr(tables, "overwrite", publish)
    for _ in range(2):
        tables.upsert(spark, path, frame((4, "e")), ["id"])
        assert sorted(map(tuple, tables.read(spark, path).collect())) == [(1, "a"), (2, "c"), (3, "d"), (4, "e")]


@pytest.mark.parametrize("stop", ["before publishing", "after removing the old rows"])
def test_partition_change_stopped_halfway_loses_no_row(spark, scratch_dir, monkeypatch, stop):
    path, month = f"{scratch_dir}/t", F.substring("day", 1, 7)
    frame = lambda *rows: spark.createDataFrame(rows, "id int, day string, v string")
    upsert = lambda rows: tables.upsert_partitioned(spark, path, rows, ["id", "day"], "month", month)
    january = [(i, f"2024-01-0{i}", "old") for i in (1, 2, 3)]
    upsert(frame(*january, (1, "2024-02-01", "old")))
    february = lambda: sorted(f for f in tables.read(spark, path).inputFiles() if "2024-02" in f)
    untouched = february()
    publish = tables.overwrite_partitions

    def stopped(df, target, part):
        if stop.startswith("after"):
            publish(df.limit(1).withColumn("v", F.lit("half")), target, part)
        raise RuntimeError("stopped")

    monkeypatch.setattr(tables, "overwrite_partitions", stopped)
    with pytest.raises(RuntimeError):
        upsert(frame((2, "2024-01-02", "new")))
    monkeypatch.setattr(tables, "overwrite_partitions", publish)
    upsert(frame((9, "2024-01-09", "new")))
    found = sorted((r.id, r.day, r.v) for r in tables.read(spark, path).collect())
    assert found == sorted([january[0], (2, "2024-01-02", "new"), january[2], (9, "2024-01-09", "new"), (1, "2024-02-01", "old")])
    assert february() == untouched


def test_a_partition_without_new_rows_becomes_empty(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string")
    tables.replace_partitions(spark, path, rows, "part", ["a", "b"])
    tables.replace_partitions(spark, path, rows.filter("id = 3"), "part", ["a", "c"])
    assert [tuple(r) for r in tables.read(spark, path).collect()] == [(2, "b")]


def test_a_rerun_after_a_stop_before_the_mark_stores_it(spark, scratch_dir, monkeypatch):
    from lakemart.plans.legislature.loads import load_parties

    parties = spark.createDataFrame([(7, "AB", "made up")], "id bigint, sigla string, nome string")
    load = lambda: load_parties(spark, parties, f"{scratch_dir}/b", f"{scratch_dir}/c")
    write, calls = control.write_state, []
    monkeypatch.setattr(control, "write_state", lambda *a, **k: calls.append(k))
    load()
    monkeypatch.setattr(control, "write_state", write)
    assert load().count() == 0
    assert control.read_state(spark, f"{scratch_dir}/c", "partidos")["mark_id"] == 7


class Creatures:
    """Made-up detail documents; some ids fail for now."""

    def __init__(self, *failing):
        self.failing = failing

    def __call__(self, url, attempt, row):
        item = int(url.rstrip("/").split("/")[-1])
        return (500, None) if item in self.failing else (200, json.dumps({"id": item, "name": "made up"}))


def test_failed_details_are_asked_for_again(spark, scratch_dir):
    items = spark.createDataFrame([("creature", i) for i in (1, 5, 9)], "endpoint string, id bigint")
    load = lambda api: load_creature_details(
        spark, items, api, f"{scratch_dir}/b", f"{scratch_dir}/d", f"{scratch_dir}/c", dt.datetime(2024, 12, 1), "https://x.test"
    )
    assert sorted(r.id for r in load(Creatures(5)).collect()) == [1, 9]
    assert [r.id for r in load(Creatures()).collect()] == [5]
    assert control.read_state(spark, f"{scratch_dir}/c", "creature_details")["mark_id"] == 9


class Votes:
    """One made-up vote per month; January fails for now."""

    def __init__(self, failing):
        self.failing = failing

    def __call__(self, url, attempt, row):
        month = url.split("dataInicio=")[1][:7]
        if self.failing and month == "2024-01":
            return 500, None
        return 200, json.dumps({"dados": [{"id": month, "dataHoraRegistro": f"{month}-10T10:00:00"}], "links": []})


def test_votes_of_a_failed_month_are_stored_later(spark, scratch_dir):
    windows, state = vote_windows(spark, dt.date(2024, 1, 1), dt.date(2024, 2, 29)), f"{scratch_dir}/c"
    mark = dt.datetime(2023, 12, 31)
    for failing, stored, reached in ((True, ["2024-02"], mark), (False, ["2024-01", "2024-02"], dt.datetime(2024, 2, 10, 10))):
        load_vote_pages(spark, windows, Votes(failing), f"{scratch_dir}/b", f"{scratch_dir}/d", state, mark, "https://x.test")
        assert sorted(r.id for r in tables.read(spark, f"{scratch_dir}/b").collect()) == stored
        mark = control.read_state(spark, state, "votacoes")["mark_time"]
        assert mark == reached


def test_an_older_expense_load_that_arrives_late_changes_nothing(spark, data_dir, scratch_dir):
    from lakemart.plans.legislature.api import expenses_month_replace
    from lakemart.plans.legislature.loads import replace_expense_months
    from lakemart.sinks import tables

    root, bronze, state = f"{data_dir}/sf0.001", f"{scratch_dir}/expenses", f"{scratch_dir}/state"
    expenses = spark.read.parquet(f"{root}/expenses.parquet")
    newest = expenses.groupBy("id_deputado", "ano", "mes").agg({"data_ingestao": "max"}).toDF("id_deputado", "ano", "mes", "_at")
    older = expenses.join(newest, ["id_deputado", "ano", "mes"]).where("data_ingestao < _at").select(*expenses.columns)
    assert not older.isEmpty()
    replace_expense_months(spark, expenses, bronze, state)
    replace_expense_months(spark, older, bronze, state)
    expected = expenses_month_replace(spark, root)
    stored = tables.read(spark, bronze).select(*expected.columns)
    assert stored.count() == expected.count()
    assert stored.subtract(expected).isEmpty() and expected.subtract(stored).isEmpty()
