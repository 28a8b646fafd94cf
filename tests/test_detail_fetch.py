import datetime as dt

from lakemart.plans.catalogue.fetching import load_creature_details
from lakemart.sinks import tables


class Details:
    """Made-up detail documents for the test; id 3 is missing upstream."""

    def __call__(self, url, attempt, row):
        item = int(url.rstrip("/").split("/")[-1])
        if item == 3:
            return 404, None
        return 200, '{"id": %d, "name": "c%d", "is_default": true, "stats": [{"stat_name": "hp", "base_stat": 5}]}' % (item, item)


def test_details_are_fetched_above_the_mark_only(spark, scratch_dir):
    items = spark.createDataFrame([("creature", i, f"c{i}") for i in (1, 2, 3)] + [("ability", 9, "a")], "endpoint string, id bigint, name string")
    bronze, dead, state = f"{scratch_dir}/b", f"{scratch_dir}/d", f"{scratch_dir}/c"
    first = load_creature_details(spark, items, Details(), bronze, dead, state, dt.datetime(2024, 12, 1), "https://x.test")
    assert sorted((r.id, r.name, r.stats[0].base_stat) for r in first.collect()) == [(1, "c1", 5), (2, "c2", 5)]
    assert [r.status for r in tables.read(spark, dead).collect()] == [404]
    more = items.unionByName(spark.createDataFrame([("creature", 7, "c7")], "endpoint string, id bigint, name string"))
    second = load_creature_details(spark, more, Details(), bronze, dead, state, dt.datetime(2024, 12, 2), "https://x.test")
    assert [r.id for r in second.collect()] == [7]
    assert tables.read(spark, bronze).count() == 3
