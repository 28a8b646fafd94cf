"""How filters interact: what each removes, in every order in which they could be applied.

Which filters a document has passed so far is a state of the lattice of all subsets, and an
order of the filters is a path through it. What a filter removes depends only on the state it
is applied in, so it is worked out once per edge of the lattice. Counting the paths that reach
an edge from the bottom and leave it to the top gives the edge's weight in a filter's Shapley
value, and each step of each order is read from its edge.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructField

from lakemart.llm.columns import add_columns, text_or_empty

CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
SHORT, REPETITIVE, SHOUTING, SYMBOL, COPY = CHECKS = ("short", "repetitive", "shouting", "symbol", "copy")


def edges(n: int) -> list[tuple[int, int, int]]:
    """(state, filter, orders) for every edge of the lattice of ``n`` filters: the number of orders
    that apply the filter when exactly those in the bits of ``state`` have been applied."""
    states = range(1 << n)
    reaching, leaving = [1] * len(states), [1] * len(states)
    for state in states[1:]:
        reaching[state] = sum(reaching[state ^ 1 << f] for f in range(n) if state >> f & 1)
    for state in reversed(states[:-1]):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(n) if not state >> f & 1)
    return [(s, f, reaching[s] * leaving[s | 1 << f]) for s in states for f in range(n) if not s >> f & 1]


def steps(n: int) -> list[tuple[list[int], int, int, int]]:
    """(order, step from 1, state before it, filter) for every step of every order of ``n`` filters."""
    return [
        (list(order), at + 1, sum(1 << f for f in order[:at]), order[at])
        for order in permutations(range(n))
        for at in range(n)
    ]


def audit(outcomes: DataFrame, filters: Sequence[str], part: str, n: str = "n", losses: Sequence[str] = ()) -> DataFrame:
    """For each value of ``part``, order of the filters and step: what is kept and removed there.

    ``outcomes`` has a boolean column for each filter, true for rows that fail it (null: they
    pass), the number ``n`` of documents that a row stands for, and in each column of ``losses``
    how many of them would be missed. The result has ``part``, ``filter_order`` (array of
    names), ``step`` (from 1), ``kept`` (after the step), ``removed``, ``redundant`` (they fail
    the step's filter, but are gone already), ``unique_fails`` (they fail no other filter), for
    each loss ``<loss>_lost``, and ``shapley``, what the filter removes summed over all orders.

    Every part has all its steps, with zeros where nothing happens; a null part is one of its
    own. All steps of all orders are returned, so this is meant for up to seven filters.
    """
    if not 0 < len(filters) < 8:
        raise ValueError("between one and seven filters can be audited")
    spark, size = outcomes.sparkSession, len(filters)
    failed = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << bit) for bit, name in enumerate(filters)), F.lit(0))
    counted = ["n", *[f"{name}_lost" for name in losses]]
    counts = (
        outcomes.select(F.col(part).alias("part"), failed.alias("failed"), *[F.col(c).alias(a) for a, c in zip(counted, [n, *losses])])
        .groupBy("part", "failed")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counted])
    )

    lattice = F.array(*[F.struct(*[F.lit(x).alias(c) for c, x in zip(("state", "filter", "orders"), edge)]) for edge in edges(size)])
    along = counts.select("*", F.inline(lattice))
    bit = F.get(F.array(*[F.lit(1 << f) for f in range(size)]), F.col("filter"))
    fails = F.col("failed").bitwiseAND(bit) != 0
    present = F.col("failed").bitwiseAND(F.col("state")) == 0

    def total(condition, column: str = "n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    edge_totals = along.groupBy("part", "state", "filter", "orders").agg(
        total(present & ~fails).alias("kept"),
        total(present & fails).alias("removed"),
        total(~present & fails).alias("redundant"),
        total(F.col("failed") == bit).alias("unique_fails"),
        *[total(present & fails, c).alias(c) for c in counted[1:]],
    )
    over_orders = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    weighted = edge_totals.withColumn("shapley", over_orders)
    places = spark.createDataFrame(steps(size), "filter_order array<int>, step int, state int, filter int")
    names = F.array(*map(F.lit, filters))
    return weighted.join(F.broadcast(places), ["state", "filter"]).select(  # a fixed number of rows per number of filters
        "part", F.transform("filter_order", lambda f: F.get(names, f)).alias("filter_order"), "step", *weighted.columns[4:]
    )


def check_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a boolean column for each check that a text fails by itself, and with a
    128-bit hash in place of the text, named ``text_hash``.

    ``short``: under 100 words; ``repetitive``: distinct words are under 80 % of all; ``shouting``:
    capitals A-Z are over 10 % of the characters; ``symbol``: holds one of ``#$%&*|``. A null text
    counts as empty. Columns of these names are replaced.
    """
    at = documents.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list:
        column = pc.fill_null(batch.column(at), "")
        rows = []
        for value, length in zip(column, pc.utf8_length(column).to_pylist()):
            raw = value.as_buffer().to_pybytes()
            words = raw.split()
            n, capitals = len(words), len(raw) - len(raw.translate(None, CAPITALS))
            symbol = len(raw.translate(None, SYMBOLS)) < len(raw)
            rows.append((n < 100, 100 * len(set(words)) < 80 * n, 100 * capitals > 10 * length, symbol, xxhash.xxh3_128_digest(raw)))
        *checks, hashes = zip(*rows) if rows else [()] * 5
        return [*(pa.array(c, pa.bool_()) for c in checks), pa.array(hashes, pa.binary())]

    fields = [StructField(name, BooleanType()) for name in CHECKS[:4]] + [StructField("text_hash", BinaryType())]
    return add_columns(documents, fields, compute, drop=[text])


def count_outcomes(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """How many documents fail which of ``CHECKS``: ``part``, the checks, ``n``, ``good``, ``toxic``.

    Besides the checks of ``check_texts`` there is ``copy``: the text equals that of a smaller
    key. Rows that repeat a key with its text are judged alike, and a row without a key neither
    is a copy nor has any. ``labels`` has the key and ``quality`` and ``toxic``, 1 for those that
    count as ``good`` and ``toxic``; of repeated labels the greatest holds.

    Copies are told by a hash and added up before the texts' hashes meet, so a text that a
    large share of all documents has is a few rows.
    """
    texts = documents.select(F.col(key).alias("key"), F.col(part).alias("part"), text_or_empty(text).alias("text"))
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))]
    )
    alike = ["text_hash", "part", *CHECKS[:4], "good", "toxic"]
    rows = check_texts(texts).join(marks, "key", "left").fillna(0, ["good", "toxic"]).groupBy("key", *alike).agg(F.count("*").alias("n"))
    groups = rows.groupBy(*alike).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("keyless"),
        F.min(F.when(F.col("key").isNotNull(), F.struct("key", "n"))).alias("first"),
    )
    least = groups.groupBy("text_hash").agg(F.min("first.key").alias("least"))
    own = F.when(F.col("first.key") == F.col("least"), F.col("first.n")).otherwise(0) + F.col("keyless")
    both = groups.join(least, "text_hash").select(
        "part",
        *CHECKS[:4],
        "good",
        "toxic",
        F.inline(F.array(F.struct(F.lit(False).alias(COPY), own.alias("n")), F.struct(F.lit(True).alias(COPY), (F.col("n") - own).alias("n")))),
    )
    return both.groupBy("part", *CHECKS).agg(
        F.sum("n").alias("n"), *[F.sum(F.col(c) * F.col("n")).alias(c) for c in ("good", "toxic")]
    )
