import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from lakemart.sources.fetch import fetch_per_row, split_failures
from lakemart.sources.pages import crawl_items, dead_letters
from lakemart.streaming.refresh import append_refresh


def test_stream_refresh_adds_each_row_once(spark, scratch_dir):
    src, target, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = "k bigint, v string"

    def clean(df):
        return df.withColumn("v", F.upper("v"))

    spark.createDataFrame([(1, "a"), (2, "b")], schema).write.mode("append").parquet(src)
    append_refresh(spark, src, schema, clean, target, ckpt)
    spark.createDataFrame([(3, "c"), (3, "c")], schema).write.mode("append").parquet(src)
    append_refresh(spark, src, schema, clean, target, ckpt)
    append_refresh(spark, src, schema, clean, target, ckpt)
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [(1, "A"), (2, "B"), (3, "C"), (3, "C")]
    assert os.path.isdir(ckpt)


class Scripted:
    """Answers each URL with a fixed sequence of statuses (made-up responses for the test)."""

    def __init__(self, script):
        self.script = script

    def __call__(self, url, attempt, row):
        status = self.script[url][min(attempt, len(self.script[url])) - 1]
        return status, ("{}" if status == 200 else None)


def no_wait(_seconds):
    return None


def test_rate_limits_are_retried_then_dead_lettered(spark):
    script = {"u1": [429, 429, 200], "u2": [429, 429, 429], "u3": [500]}
    requests = spark.createDataFrame([(k,) for k in script], "url string")
    responses = fetch_per_row(requests, "url", Scripted(script), sleep=no_wait)
    got = {r.url: (r.status, r.attempts, r.error) for r in responses.collect()}
    assert got["u1"] == (200, 3, None)
    assert got["u2"][0:2] == (429, 3) and "rate limited" in got["u2"][2]
    assert got["u3"] == (500, 1, "status 500")
    ok, dead = split_failures(responses)
    assert [r.url for r in ok.collect()] == ["u1"] and sorted(r.url for r in dead.collect()) == ["u2", "u3"]


def page(url, nxt, ids, status=200, when=0):
    import datetime as dt

    # Made-up list page for the test.
    body = None
    if status == 200:
        items = ",".join(f'{{"name": "n{i}", "url": "/x/{i}/"}}' for i in ids)
        body = f'{{"count": 9, "next": {"null" if nxt is None else chr(34) + nxt + chr(34)}, "results": [{items}]}}'
    return ("x", url, status, 1, dt.datetime(2024, 1, 1, 0, 0, when), body)


def test_crawl_follows_chains_and_skips_cycles(spark):
    rows = [
        page("p1", "p2", [1, 2]), page("p2", "p3", [3]), page("p3", None, [4]),
        page("q1", "q2", [10]), page("q2", None, [11], status=429, when=1), page("q2", None, [11], status=200, when=2),
        page("c1", "c2", [20]), page("c2", "c1", [21]),
    ]
    pages = spark.createDataFrame(rows, "endpoint string, url string, status bigint, attempt bigint, collected_at timestamp_ntz, body string")
    ids = sorted(r.id for r in crawl_items(pages).collect())
    assert ids == [1, 2, 3, 4, 10, 11]
    dead = dead_letters(pages).collect()
    assert [(r.url, r.falhas, r.ultimo_status, r.recuperada) for r in dead] == [("q2", 1, 429, True)]


def test_keyed_refresh_never_stores_a_key_twice(spark, scratch_dir):
    from lakemart.streaming.refresh import keyed_refresh

    src, target, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = "k string, v string"
    spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "2")], schema).write.mode("append").parquet(src)
    keyed_refresh(spark, src, schema, lambda df: df, target, ckpt, ["k"])
    spark.createDataFrame([("b", "2"), ("c", "3")], schema).write.mode("append").parquet(src)
    keyed_refresh(spark, src, schema, lambda df: df, target, ckpt, ["k"])
    keyed_refresh(spark, src, schema, lambda df: df, target, ckpt, ["k"])
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [("a", "1"), ("b", "2"), ("c", "3")]


@pytest.mark.parametrize("links", [{"z": "a2", "a2": "a1", "a1": "a2"}, {"a": "a"}, {"a": "b", "b": "missing"}])
def test_crawl_returns_every_page_of_a_chain_that_loops_or_ends(spark, links):
    """The pages are made up: each lists one item and names the next page."""
    rows = [
        ("ability", url, 200, 1, dt.datetime(2024, 1, 1), json.dumps({"next": to, "results": [{"name": url, "url": f"x/{i}/"}]}))
        for i, (url, to) in enumerate(links.items())
    ]
    pages = spark.createDataFrame(rows, "endpoint string, url string, status long, attempt long, collected_at timestamp_ntz, body string")
    assert sorted(r.name for r in crawl_items(pages).collect()) == sorted(links)
