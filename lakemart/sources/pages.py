"""Landed API pages: responses per page, failed pages, and list-page chains.

A cursor-paged list is a linked list of pages (each names its ``next``). Instead of walking
it one request at a time, the landed pages are linked by a join and walked forward from the
chain starts by jumps that double in length every round, so a chain of n pages takes about
log2(n) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import id_from_url
from lakemart.session import checkpoint_root

# One schema for every landed body: list pages use count/next/previous/results, detail
# documents use id/name and the nature stat objects.
BODY_SCHEMA = (
    "count BIGINT, next STRING, previous STRING, results ARRAY<STRUCT<name: STRING, url: STRING>>, "
    "id BIGINT, name STRING, increased_stat STRUCT<name: STRING, url: STRING>, "
    "decreased_stat STRUCT<name: STRING, url: STRING>"
)
OK = 200


def responses(pages: DataFrame) -> DataFrame:
    """The latest status-200 response of every url, with its body parsed once."""
    ok = pages.filter(F.col("status") == OK)
    newest = ok.groupBy("url").agg(F.max_by(F.struct("endpoint", "body", "collected_at"), "collected_at").alias("r"))
    return newest.select(
        F.col("r.endpoint").alias("endpoint"),
        "url",
        F.col("r.collected_at").alias("collected_at"),
        F.from_json("r.body", BODY_SCHEMA).alias("doc"),
    )


def dead_letters(pages: DataFrame) -> DataFrame:
    """Every url that failed at least once: failures, last failed status, and whether a
    success was collected after that last failure. One aggregate pass over the pages."""
    failed = F.col("status") != OK
    grouped = pages.groupBy("url").agg(
        F.max("endpoint").alias("endpoint"),
        F.count_if(failed).alias("falhas"),
        F.max(F.when(failed, F.struct("collected_at", "status"))).alias("_last_fail"),
        F.max(F.when(~failed, F.col("collected_at"))).alias("_last_ok"),
    )
    return grouped.filter(F.col("falhas") > 0).select(
        "endpoint",
        "url",
        F.col("falhas").cast("bigint"),
        F.col("_last_fail.status").cast("bigint").alias("ultimo_status"),
        F.coalesce(F.col("_last_ok") > F.col("_last_fail.collected_at"), F.lit(False)).alias("recuperada"),
    )


def reached_list_pages(resp: DataFrame) -> DataFrame:
    """List pages reached by following ``next`` from each chain start.

    A start is a responded list page that no other responded page of the same endpoint names
    as ``next``. Pages up to distance d are known after about log2(d) rounds: each round adds
    the pages one jump away from the known ones, then doubles the jumps. A round that adds no
    page ends the walk, also where a chain runs into a loop. The links are read from the pages
    once, and each round is checkpointed to cut lineage; only one count per round reaches the driver.
    """
    page = ["endpoint", "url"]
    checkpoint_root(resp.sparkSession)
    lists = resp.filter(F.col("doc.results").isNotNull()).select(*page, F.col("doc.next").alias("to")).checkpoint()
    named = lists.filter("url != to").select("endpoint", F.col("to").alias("url"))
    jumps = lists.join(lists.select("endpoint", F.col("url").alias("to")), ["endpoint", "to"], "left_semi").checkpoint()
    reached = lists.select(*page).join(named, page, "left_anti").checkpoint()
    before, known = 0, reached.count()
    while known > before:
        ahead = reached.join(jumps, page).select("endpoint", F.col("to").alias("url"))
        reached = reached.union(ahead).distinct().checkpoint()
        before, known = known, reached.count()
        if known > before:
            second = jumps.select("endpoint", F.col("url").alias("to"), F.col("to").alias("_end"))
            jumps = jumps.join(second, ["endpoint", "to"]).select(*page, F.col("_end").alias("to")).checkpoint()
    return resp.join(reached, page, "left_semi")


def crawl_items(pages: DataFrame, marks: dict[str, int] | None = None) -> DataFrame:
    """Every item listed on a reached list page: (endpoint, id from its url, name).

    Items whose url does not end in an integer are skipped; one row per (endpoint, id),
    keeping only ids above the endpoint's mark when marks are given.
    """
    reached = reached_list_pages(responses(pages))
    items = reached.select("endpoint", F.explode("doc.results").alias("it")).select(
        "endpoint", id_from_url("it.url").alias("id"), F.col("it.name").alias("name")
    )
    items = items.filter(F.col("id").isNotNull())
    if marks:
        cond = F.lit(True)
        for endpoint, mark in marks.items():
            cond = cond & ((F.col("endpoint") != endpoint) | (F.col("id") > F.lit(mark)))
        items = items.filter(cond)
    return items.groupBy("endpoint", "id").agg(F.mode("name", True).alias("name"))


def listed_items(resp: DataFrame, first: Column) -> DataFrame:
    """(``endpoint``, ``id``, ``name``, ``url``) of every item on the list pages that ``next`` links reach
    from those where ``first`` is true, for lists whose later pages have opaque addresses.

    ``endpoint`` is that of the first page. Links are followed exactly, until one is null, has no
    answer or was visited. Jumps double in length each round, as in ``reached_list_pages``. Items
    whose url does not end in an integer are skipped.
    """
    checkpoint_root(resp.sparkSession)
    lists = resp.filter(F.col("doc.results").isNotNull()).select("endpoint", "url", "doc")
    links = lists.select("url", F.col("doc.next").alias("to"))
    jumps = links.join(lists.select(F.col("url").alias("to")), "to", "left_semi").select("url", "to").checkpoint()
    reached = lists.filter(first).select("endpoint", "url").checkpoint()
    before, known = 0, reached.count()
    while known > before:
        reached = reached.union(reached.join(jumps, "url").select("endpoint", "to")).distinct().checkpoint()
        before, known = known, reached.count()
        if known > before:
            ahead = jumps.select(F.col("url").alias("to"), F.col("to").alias("_end"))
            jumps = jumps.join(ahead, "to").select("url", F.col("_end").alias("to")).checkpoint()
    items = reached.join(lists.select("url", F.explode("doc.results").alias("item")), "url")
    return items.select("endpoint", id_from_url("item.url").alias("id"), "item.name", "item.url").filter(F.col("id").isNotNull())


def unanswered(pages: DataFrame) -> DataFrame:
    """(``endpoint``, ``url``, ``tentativas``, ``ultimo_status``) of every url that was asked and never answered."""
    tried = pages.groupBy("url").agg(
        F.max("endpoint").alias("endpoint"),
        F.count_distinct("collected_at").alias("tentativas"),
        F.max_by("status", "collected_at").alias("ultimo_status"),
        F.bool_or(F.col("status") == OK).alias("_answered"),
    )
    return tried.filter(~F.col("_answered")).select("endpoint", "url", "tentativas", "ultimo_status")
