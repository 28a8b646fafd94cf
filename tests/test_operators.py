import datetime as dt

from pyspark.sql import functions as F

from lakemart.operators.changes import changed_rows, current_view, version_log
from lakemart.operators.dedupe import latest_per_key, latest_slice, most_frequent
from lakemart.operators.payloads import drop_all_null_columns, nested_to_json, stringify, unwrap_records, zip_series
from lakemart.operators.quality import conform, violation_counts

T0 = dt.datetime(2024, 1, 1)


def at(days):
    return T0 + dt.timedelta(days=days)


def test_latest_per_key_and_slice(spark):
    df = spark.createDataFrame(
        [(1, "a", at(0)), (1, "b", at(1)), (2, "c", at(0)), (2, "c", at(0))], "k bigint, v string, t timestamp_ntz"
    )
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], "t").collect()) == [(1, "b", at(1)), (2, "c", at(0))]
    slice_ = latest_slice(df, ["k"], "t")
    assert sorted(tuple(r) for r in slice_.collect()) == [(1, "b", at(1)), (2, "c", at(0)), (2, "c", at(0))]


def test_most_frequent_ties_to_smallest(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, "a"), (2, None), (3, "z")], "k int, v string")
    got = {r.k: r.v for r in most_frequent(df, ["k"], "v").collect()}
    assert got == {1: "a", 2: None, 3: "z"}


def test_version_log_a_a_b_a(spark):
    rows = [(7, "A", at(0)), (7, "A", at(1)), (7, "B", at(2)), (7, "A", at(3)), (7, "A", at(3))]
    df = spark.createDataFrame(rows, "id bigint, c string, t timestamp_ntz")
    log = version_log(df, "id", "t", ["c"])
    assert [(r.c, r.t) for r in log.orderBy("t").collect()] == [("A", at(0)), ("B", at(2)), ("A", at(3))]
    assert current_view(log, ["id"], "t").first().c == "A"


def test_changed_rows_is_idempotent(spark):
    schema = "id bigint, c string, t timestamp_ntz"
    first = spark.createDataFrame([(1, "A", at(0)), (2, "X", at(0))], schema)
    log = changed_rows(first, None, "id", "t", ["c"])
    second = spark.createDataFrame([(1, "A", at(1)), (2, "Y", at(1)), (3, "N", at(1))], schema)
    added = changed_rows(second, log, "id", "t", ["c"])
    assert sorted((r.id, r.c) for r in added.collect()) == [(2, "Y"), (3, "N")]
    stored = log.unionByName(added)
    assert changed_rows(second, stored, "id", "t", ["c"]).count() == 0
    assert changed_rows(first, stored, "id", "t", ["c"]).count() == 0


def test_violation_counts_count_nulls_as_violations(spark):
    df = spark.createDataFrame([(1, 5.0), (None, -1.0), (2, None)], "a bigint, v double")
    rules = {"a_present": F.col("a").isNotNull(), "v_positive": F.col("v") > 0}
    got = {r.rule: (r.violations, r.total) for r in violation_counts(df, rules).collect()}
    assert got == {"a_present": (1, 3), "v_positive": (2, 3)}


def test_conform_casts_orders_and_rejects_missing(spark):
    df = spark.createDataFrame([("1", "x")], "b string, a string")
    assert conform(df, "a STRING, b BIGINT").first() == ("x", 1)
    try:
        conform(df, "a STRING, z INT")
    except ValueError:
        pass
    else:
        raise AssertionError("missing column accepted")


def test_zip_series_missing_measure_is_null(spark):
    # Made-up payload for the test.
    body = '{"lat": 1.5, "daily": {"time": ["d1", "d2", "d3"], "t": [1.0, null, 3.0]}}'
    df = spark.createDataFrame([(body,)], "body string").select(
        F.from_json("body", "lat DOUBLE, daily STRUCT<time: ARRAY<STRING>, t: ARRAY<DOUBLE>, rain: ARRAY<DOUBLE>>").alias("p")
    ).select("p.*")
    rows = zip_series(df, "daily", "time", ["t", "rain", "absent"], ["lat"]).collect()
    assert [(r.lat, r.time, r.t, r.rain, r.absent) for r in rows] == [
        (1.5, "d1", 1.0, None, None), (1.5, "d2", None, None, None), (1.5, "d3", 3.0, None, None),
    ]


def test_unwrap_records_envelope_and_bare_array(spark):
    # Made-up payloads for the test.
    df = spark.createDataFrame([(1, '{"dados": [{"id": 5, "nome": "a"}, {"id": 6}]}'), (2, '[{"id": 7, "nome": "b"}]')], "req int, body string")
    env = unwrap_records(df.filter("req = 1"), "body", "id BIGINT, nome STRING", "dados", {"nome": "name"}, keep=["req"])
    assert [tuple(r) for r in env.collect()] == [(1, 5, "a"), (1, 6, None)]
    bare = unwrap_records(df.filter("req = 2"), "body", "id BIGINT, nome STRING", None)
    assert [tuple(r) for r in bare.collect()] == [(7, "b")]


def test_nested_to_json_null_columns_and_stringify(spark):
    df = spark.createDataFrame([(1, {"a": "x"}, None)], "id int, `micro-regiao` map<string,string>, empty string")
    flat = nested_to_json(df)
    assert flat.columns == ["id", "micro_regiao", "empty"] and flat.first().micro_regiao == '{"a":"x"}'
    assert drop_all_null_columns(flat).columns == ["id", "micro_regiao"]
    assert stringify(flat).first() == ("1", '{"a":"x"}', None)


def test_changed_rows_in_one_pass_equals_snapshot_by_snapshot(spark):
    schema = "id bigint, c string, t timestamp_ntz"
    snapshots = [
        [(1, "A", at(0)), (2, "X", at(0))],
        [(1, "A", at(1)), (2, "Y", at(1)), (3, "N", at(1))],
        [(1, "B", at(2)), (2, "Y", at(2))],
        [(1, "A", at(3)), (3, "N", at(3))],
    ]
    stored = changed_rows(spark.createDataFrame(snapshots[0], schema), None, "id", "t", ["c"])
    for snap in snapshots[1:]:
        stored = stored.unionByName(changed_rows(spark.createDataFrame(snap, schema), stored, "id", "t", ["c"]))
    first = changed_rows(spark.createDataFrame(snapshots[0], schema), None, "id", "t", ["c"])
    rest = spark.createDataFrame([r for s in snapshots[1:] for r in s], schema)
    at_once = first.unionByName(changed_rows(rest, first, "id", "t", ["c"]))
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in at_once.collect())
    assert sorted((r.id, r.c) for r in at_once.collect()) == [(1, "A"), (1, "A"), (1, "B"), (2, "X"), (2, "Y"), (3, "N")]


def test_preview_returns_at_most_n_rows(spark):
    from lakemart.operators.dedupe import preview

    df = spark.range(100)
    assert preview(df, 7).count() == 7 and preview(df.limit(3), 7).count() == 3
