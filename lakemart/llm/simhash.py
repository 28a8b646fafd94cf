"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has a bit set where most of its shingles' hashes have it set, so
similar texts differ in few bits. Two fingerprints within the distance must agree almost
wholly in one of their segments. Each fingerprint therefore looks up, segment by segment,
all values in a small Hamming ball around its own, and whole distances are checked on what
it finds.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from lakemart.llm.columns import add_columns, content_hash, stored, text_or_empty
from lakemart.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SHINGLE, DISTANCE, SEED = 3, 3, 42
SEGMENTS = 2


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of a text's word shingles, repeats included; 0 without words."""
    words = WORDS.findall(text.translate(LOWER))
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(" ".join(run), SEED) for run in runs), ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(``key``, ``content``, ``bits``): each document's fingerprint as a signed long, with a
    hash of its text that tells rows with the same key apart."""

    def compute(batch: pa.RecordBatch) -> list:
        values = [fingerprint(x.as_py(), shingle) for x in batch.column(2)]
        return [pa.array(np.array(values, np.uint64).view(np.int64))]

    texts = documents.select(F.col(key).alias("key"), content_hash(text).alias("content"), text_or_empty(text).alias("text"))
    return add_columns(texts, [StructField("bits", LongType())], compute).drop("text")


def _ball(width: int, radius: int) -> list[int]:
    """All differences of at most ``radius`` bits in a segment of ``width`` bits."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def close_pairs(distinct: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (``a``, ``b``) of fingerprints from column ``bits`` that differ in 1 to ``distance`` bits.

    ``distinct`` holds each fingerprint once. Of ``segments`` parts, one differs in at most
    ``distance // segments`` bits, so looking up balls of that radius misses no pair.

    There are many times more lookups than fingerprints, which Spark's size estimates leave out. The
    join is therefore told to sort and merge, or it would send all lookups to the driver to broadcast.
    """
    width, radius = 64 // segments, distance // segments
    if 64 % segments:
        raise ValueError("64 bits must divide into equal segments")

    def part(s: int) -> Column:
        return F.shiftrightunsigned("bits", s * width).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))

    values = F.array(*[F.struct(F.lit(s).alias("s"), part(s).alias("v")) for s in range(segments)])
    table = distinct.select(F.col("bits").alias("b"), F.explode(values).alias("at")).select("b", "at.*")
    probes = table.select(F.col("b").alias("a"), "s", F.explode(F.lit(_ball(width, radius))).alias("off"), "v")
    probes = probes.select("a", "s", F.col("v").bitwiseXOR(F.col("off")).alias("v"))
    near = (probes["s"] == table["s"]) & (probes["v"] == table["v"]) & (F.col("a") < F.col("b"))
    return probes.hint("merge").join(table, near & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """(``key``, ``content``, ``bits``, ``root``, ``component``): the smallest key that each document
    reaches through links of at most ``distance`` differing bits, its own included. ``root`` is the
    smallest fingerprint so reached; it tells groups apart that share a key.

    A null text counts as empty; texts without words share fingerprint 0 and so are linked
    like any others. Repeated rows give repeated results; rows without a key get a component
    (null if no document in it has a key). Copies are reduced to one fingerprint before the
    search, so a large group of them adds no pairs.
    """
    prints = stored(fingerprints(documents, key, text, shingle))
    distinct = prints.groupBy("bits").agg(F.min("key").alias("least"))
    groups = connected_components(close_pairs(distinct.select("bits"), distance)).withColumnRenamed("node", "bits")
    rooted = stored(distinct.join(groups, "bits", "left").withColumn("root", F.coalesce("root", "bits")))
    components = rooted.groupBy("root").agg(F.min("least").alias("component"))
    return prints.join(rooted.join(components, "root").select("bits", "root", "component"), "bits").select(
        "key", "content", "bits", "root", "component"
    )


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """``documents`` without near duplicates: of each linked group, the one with the smallest key
    stays, or the smallest text hash where keys are equal or missing.

    ``how`` takes the shingle length and distance of ``near_duplicates``.
    """
    found = near_duplicates(documents, key, text, **how)
    place = F.struct(F.col("key").isNull().alias("none"), "key", "content")
    own = "_own"
    while any(c.lower().startswith(own) for c in documents.columns):
        own += "_"
    chosen = found.groupBy("root").agg(F.min(place).alias("chosen"))
    chosen = chosen.select(F.col("chosen.key").alias(f"{own}_key"), F.col("chosen.content").alias(f"{own}_content"))
    rows = documents.withColumn(own, content_hash(text))
    same = F.col(key).eqNullSafe(F.col(f"{own}_key")) & (F.col(own) == F.col(f"{own}_content"))
    return rows.join(chosen, same, "left_semi").dropDuplicates([key, own]).drop(own)
