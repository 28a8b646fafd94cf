import datetime as dt

from pyspark.sql import functions as F

from lakemart.sinks import control, tables


def kv(spark, rows):
    return spark.createDataFrame(rows, "k bigint, v string")


def as_set(df):
    return sorted(tuple(r) for r in df.select("k", "v").collect())


def test_upsert_takes_source_values_including_null(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    tables.overwrite(kv(spark, [(1, "a"), (2, "b")]), path)
    source = kv(spark, [(2, None), (3, "c")])
    tables.upsert(spark, path, source, ["k"])
    assert as_set(tables.read(spark, path)) == [(1, "a"), (2, None), (3, "c")]
    tables.upsert(spark, path, source, ["k"])
    assert as_set(tables.read(spark, path)) == [(1, "a"), (2, None), (3, "c")]


def test_replace_where_keeps_null_predicate_rows(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    tables.overwrite(spark.createDataFrame([(1, "a"), (None, "n"), (2, "b")], "k bigint, v string"), path)
    tables.replace_where(spark, path, kv(spark, []), F.col("k") == 1)
    assert sorted(tables.read(spark, path).collect(), key=str) == sorted([(None, "n"), (2, "b")], key=str)


def test_insert_new_is_idempotent(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    batch = kv(spark, [(1, "a"), (2, "b")])
    assert tables.insert_new(spark, path, batch, ["k"]).count() == 2
    assert tables.insert_new(spark, path, batch, ["k"]).count() == 0
    assert tables.read(spark, path).count() == 2


def test_upsert_partitioned_rewrites_only_touched_months(spark, scratch_dir):
    path = f"{scratch_dir}/s"
    schema = "k string, time string, v double"
    first = spark.createDataFrame([("p", "2024-01-01", 1.0), ("p", "2024-02-01", 2.0)], schema)
    tables.upsert_partitioned(spark, path, first, ["k", "time"], "m", F.substring("time", 1, 7))
    second = spark.createDataFrame([("p", "2024-02-01", None), ("p", "2024-02-02", 3.0)], schema)
    tables.upsert_partitioned(spark, path, second, ["k", "time"], "m", F.substring("time", 1, 7))
    got = sorted((r.time, r.v) for r in tables.read(spark, path).collect())
    assert got == [("2024-01-01", 1.0), ("2024-02-01", None), ("2024-02-02", 3.0)]


def test_control_rows_are_replaced_per_process(spark, scratch_dir):
    path = f"{scratch_dir}/controle"
    control.write_state(spark, path, "a", mark_id=1)
    control.write_state(spark, path, "b", mark_time=dt.datetime(2024, 1, 1))
    control.write_state(spark, path, "a", mark_id=5, status=control.FAILED)
    state = {r.process: r for r in control.read_all(spark, path).collect()}
    assert state["a"].mark_id == 5 and state["a"].status == control.FAILED
    assert state["b"].mark_time == dt.datetime(2024, 1, 1)
    assert control.read_state(spark, path, "missing") is None
