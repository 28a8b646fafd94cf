"""Validity periods, however they are loaded, and values as of a moment."""

import datetime as dt
import random

from lakemart.operators.history import as_of, load_history, validity_periods
from lakemart.plans.legislature import api
from lakemart.plans.legislature.loads import load_deputy_history
from lakemart.sinks import tables

DAY = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_a_returning_value_starts_a_new_period(spark):
    rows = [(1, DAY(i), v) for i, v in enumerate([None, None, "B", "A", "A", None])] + [(1, DAY(2), "B"), (2, DAY(9), "C")]
    frame = spark.createDataFrame(rows, "id int, t timestamp_ntz, v string")
    found = sorted(map(tuple, validity_periods(frame, "id", "t", ["v"]).collect()))
    assert found == [
        (1, 1, None, DAY(0), DAY(2), False),
        (1, 2, "B", DAY(2), DAY(3), False),
        (1, 3, "A", DAY(3), DAY(5), False),
        (1, 4, None, DAY(5), None, True),
        (2, 1, "C", DAY(9), None, True),
    ]


def test_loading_in_steps_gives_the_same_history(spark, data_dir, scratch_dir):
    deputies = spark.read.parquet(f"{data_dir}/sf0.01/deputies.parquet")
    days = sorted(r[0] for r in deputies.selectExpr("date(data_ingestao)").distinct().collect())
    cuts = [days[0], days[len(days) // 3], days[2 * len(days) // 3], None]
    for start, end in zip(cuts, cuts[1:]):
        step = deputies.filter(f"date(data_ingestao) >= '{start}'" + (f" and date(data_ingestao) < '{end}'" if end else ""))
        for _ in range(2):
            load_deputy_history(spark, step, f"{scratch_dir}/h")
    whole = api.dim_deputado_historico(spark, f"{data_dir}/sf0.01")
    stored = tables.read(spark, f"{scratch_dir}/h").select(*whole.columns)
    assert stored.count() == whole.count() and stored.subtract(whole).isEmpty()
    assert not whole.filter("versao > 1").isEmpty()


def test_values_as_of_a_moment_equal_looking_each_up(spark):
    rng = random.Random(2)
    periods = [(k, DAY(d), rng.choice(["A", "B", None])) for k in range(6) for d in rng.sample(range(5, 40), rng.randrange(4))]
    rows = [(rng.randrange(8), DAY(rng.randrange(45)), i) for i in range(200)]
    history = spark.createDataFrame(periods, "k int, valido_de timestamp_ntz, v string")
    found = as_of(spark.createDataFrame(rows, "k int, at timestamp_ntz, i int"), "at", history, "k", ["v"])
    for key, at, _, value in map(tuple, found.collect()):
        own = sorted((p for p in periods if p[0] == key), key=lambda p: p[1])
        before = [p for p in own if p[1] < at]
        assert value == (before[-1][2] if before else own[0][2] if own else None)
    assert found.count() == len(rows)


def test_every_document_counts_for_one_party(spark, data_dir):
    root = f"{data_dir}/odd"
    held = api.spend_by_party_held(spark, root).selectExpr("sum(qtd_documentos)", "sum(total_liquido)").first()
    assert tuple(held) == tuple(api.cleaned_despesas(spark, root).selectExpr("count(*)", "sum(valor_liquido)").first())


def test_history_of_an_empty_load_stays(spark, scratch_dir):
    rows = spark.createDataFrame([(1, DAY(0), "A")], "id int, t timestamp_ntz, v string")
    for frame in (rows, rows.limit(0)):
        load_history(spark, f"{scratch_dir}/h", frame, "id", "t", ["v"])
        assert tables.read(spark, f"{scratch_dir}/h").count() == 1
