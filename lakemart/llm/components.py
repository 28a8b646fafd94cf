"""Connected components of a large graph, as Spark joins.

Every round links each node's larger neighbours to the smallest node it knows, then each
node to the smallest of its smaller ones. The edges shrink towards stars around the smallest
node of each component in a number of rounds that grows with the logarithm of its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.columns import stored


def _edges(pairs: DataFrame) -> DataFrame:
    return pairs.where("a != b").distinct()


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link all neighbours ``b`` of each ``a`` (and ``a`` itself) to the smallest of them all."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (columns ``a``, ``b``), ``root`` being the
    smallest node reachable from it. Null ends and self-links are ignored.

    Each round's edges are checkpointed, which cuts the plan and survives lost executors; only
    a count and a checksum per round reach the driver. A node with very many links is one
    partly aggregated row on one side of each join and splittable rows on the other.
    """
    edges = stored(_edges(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _edges(large)
        small = _towards_smallest(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            small.select("a", F.col("least").alias("b"))
        )
        edges = stored(_edges(small))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
