import datetime as dt

from lakemart.functions import first_element, map_field
from lakemart.operators.incremental import load_summary, reload_window
from lakemart.session import scan, seed_table, table_path
from lakemart.sinks import tables
from lakemart.sources.fetch import fetch_details


def test_evolving_append_and_scan_by_name(spark, scratch_dir):
    path = table_path(scratch_dir, "bronze", "ds_test", "raw_x", "dev")
    tables.append_evolving(spark, spark.createDataFrame([(1,)], "id bigint"), path)
    tables.append_evolving(spark, spark.createDataFrame([(2, "new")], "id bigint, extra string"), path)
    tables.append_evolving(spark, spark.createDataFrame([], "id bigint"), path)
    rows = sorted(tuple(r) for r in scan(spark, scratch_dir, "bronze", "ds_test", "raw_x", "dev").select("id", "extra").collect())
    assert rows == [(1, None), (2, "new")]


def test_reload_window_is_inclusive(spark):
    days = spark.createDataFrame([(f"2024-12-{d:02d}",) for d in range(1, 32)] + [("2025-01-06",), ("2025-01-07",)], "time string")
    got = [r.time for r in reload_window(days, "time", dt.date(2024, 12, 31), back=3, ahead=6).collect()]
    assert got == ["2024-12-28", "2024-12-29", "2024-12-30", "2024-12-31", "2025-01-06"]


def test_load_summary(spark):
    history = spark.createDataFrame([(1,), (1,), (2,)], "id bigint")
    assert load_summary(history, history.limit(1), "id") == {"inserted": 1, "versions": 3, "keys": 2}


def test_map_field_and_first_element(spark):
    # Made-up values for the test.
    df = spark.createDataFrame(
        [({"id": "1", "sigla": "N"}, '[{"id": 5, "UF": "AC"}, {"id": 6}]'), ({}, "[]"), (None, "not json")],
        "regiao map<string,string>, membros string",
    )
    rows = df.select(
        map_field("regiao", "id", "int").alias("rid"), first_element("membros", "id BIGINT, UF STRING", "UF").alias("uf")
    ).collect()
    assert [(r.rid, r.uf) for r in rows] == [(1, "AC"), (None, None), (None, None)]


def seeded(url, attempt, row):
    # Made-up detail documents for the test.
    if url.endswith("/2/"):
        return 500, None
    item = url.rstrip("/").split("/")[-1]
    return 200, '{"id": %s, "name": "v%s", "version_group": {"name": "g"}}' % (item, item)


def test_fetch_details_decodes_and_separates_failures(spark):
    items = seed_table(spark, [("/v/1/",), ("/v/2/",), ("/v/3/",)], "url string")
    docs, dead = fetch_details(items, "url", seeded, "id BIGINT, name STRING, version_group STRUCT<name: STRING>")
    assert sorted((r.id, r.version_group.name) for r in docs.collect()) == [(1, "g"), (3, "g")]
    assert [r.url for r in dead.collect()] == ["/v/2/"]


def test_metro_members_come_from_lists_only(spark):
    from lakemart.plans.geography.mart import metro_bridge

    rows = [(1, '[{"id": 7, "nome": "a"}]'), (2, '{"id": 7, "nome": "a"}'), (3, "[broken"), (4, None), (5, ' [{"id": 8, "nome": "b"}]')]
    found = metro_bridge(spark.createDataFrame(rows, "id bigint, municipios string")).collect()
    assert sorted(r[0] for r in found) == [1, 5]


def test_most_frequent_value_with_ties_and_nulls(spark):
    from lakemart.operators.dedupe import most_frequent

    rows = [(1, "b"), (1, "a"), (1, None), (1, None), (1, None), (2, None), (None, "z"), (None, "z"), (None, "a")]
    found = most_frequent(spark.createDataFrame(rows, "k int, v string"), ["k"], "v").collect()
    assert {r.k: r.v for r in found} == {1: "a", 2: None, None: "z"}
