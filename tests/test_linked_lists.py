"""Lists whose pages are linked by opaque cursors: walking, loading and asking again."""

import datetime as dt
import json

from lakemart.plans.catalogue import lists
from lakemart.plans.jobs import read_dataset
from lakemart.sinks import control
from lakemart.sources.fetch import fetch_linked_pages


class Api:
    """Made-up lists: pages by address, some of which fail for now."""

    def __init__(self, pages, failing=()):
        self.pages, self.failing = pages, failing

    def __call__(self, url, attempt, row):
        if url in self.failing:
            return 500, None
        page = self.pages.get(url)
        return (200, json.dumps(page)) if page else (404, None)


def page(endpoint, ids, following=None):
    return {"next": following, "results": [{"name": f"{endpoint}-{i}", "url": f"x/{endpoint}/{i}/"} for i in ids]}


PAGES = {
    "x/item": page("item", [1, 2], "x/?cursor=b"),
    "x/?cursor=b": page("item", [3], "x/?cursor=c"),
    "x/?cursor=c": page("item", [4, 2], "x/item"),  # leads back to the start
    "x/location": page("location", [7]),
}


def test_links_are_followed_until_they_end_or_return(spark):
    starts = spark.createDataFrame([("item", "x/item"), ("location", "x/location"), ("gone", "x/gone")], "endpoint string, url string")
    found = fetch_linked_pages(starts, "url", Api(PAGES, ["x/?cursor=c"]), keep=["endpoint"]).collect()
    assert sorted((r.endpoint, r.url, r.status) for r in found) == [
        ("gone", "x/gone", 404), ("item", "x/?cursor=b", 200), ("item", "x/?cursor=c", 500), ("item", "x/item", 200), ("location", "x/location", 200),
    ]
    assert len(fetch_linked_pages(starts, "url", Api(PAGES), keep=["endpoint"]).collect()) == 5


def test_a_failed_page_is_asked_again_and_its_items_added(spark, scratch_dir):
    starts = spark.createDataFrame([("item", "x/item"), ("location", "x/location")], "endpoint string, url string")
    for failing, ids, dead in ((["x/?cursor=b"], [1, 2], 1), ([], [1, 2, 3, 4], 0), ([], [1, 2, 3, 4], 0)):
        landed = lists.fetch_lists(spark, scratch_dir, starts, Api(PAGES, failing), f"{scratch_dir}/landed")
        stored = lists.load_lists(spark, landed, scratch_dir).collect()
        assert sorted(r.id for r in stored if r.endpoint == "item") == ids
        assert [r.nome for r in stored if r.endpoint == "location"] == ["location_7"]
        assert read_dataset(spark, scratch_dir, "dead_letters").count() == dead
        assert control.read_state(spark, f"{scratch_dir}/controle", "list_item")["mark_id"] == ids[-1]
    assert read_dataset(spark, scratch_dir, "dim_item").count() == 4


def test_a_late_document_with_a_small_id_is_added(spark, scratch_dir):
    at = lambda n: dt.datetime(2024, 1, 1, 0, 0, n)
    document = lambda i, group: json.dumps({"id": i, "name": f"v{i}", "version_group": group})
    rows = [
        ("version", "x/version", 200, 1, at(0), json.dumps(page("version", [1, 2, 3]))),
        ("version", "x/version/1/", 500, 1, at(1), None),
        ("version", "x/version/2", 200, 1, at(1), document(2, {"name": "g"})),
        ("version", "x/version/3//", 200, 1, at(1), document(3, None)),
        ("version", "x/version/9/", 200, 1, at(1), document(9, None)),  # not listed
    ]
    late = ("version", "x/version/1/", 200, 1, at(2), document(1, {"name": "g"}))
    for landed, want, dead in ((rows, {2: "g", 3: None}, ["x/version/1"]), ([*rows, late], {1: "g", 2: "g", 3: None}, [])):
        frame = spark.createDataFrame(landed, "endpoint string, url string, status bigint, attempt bigint, collected_at timestamp_ntz, body string")
        assert {r.id_version: r.version_group for r in lists.load_version_details(spark, frame, scratch_dir).collect()} == want
        assert [r.url for r in read_dataset(spark, scratch_dir, "version_dead_letters").collect()] == dead
