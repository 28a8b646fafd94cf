"""Exact top-k search by inner product over a bit-sliced index.

Components are whole numbers, stored by bit position: one bitmap over the rows for each bit
of each component. A query's scores for all rows of a block come from adding bitmaps, so one
machine word handles 64 rows. The best rows are then picked from the most significant slice
of the scores downward, and rows that tie at the boundary are told apart exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries of a block. Small inputs are cut finer, so that all cores have work.
ROWS, QUERIES, FEWEST = 65_536, 65_536, 1_024


def quantise(vector: str | Column, scale: int = 64) -> Column:
    """Whole-number components ``floor(scale * x)``; null for a vector that is null or has a
    null, infinite or undefined component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class SlicedBlock:
    """The bit slices of a block of rows, in order of id.

    Components are stored as their distance from the component's least value, or for negative
    weights from its greatest, so that all sums are of natural numbers; what this adds to a
    query's scores is the same for every row.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        low, high = self.vectors.min(axis=0), self.vectors.max(axis=0)
        values = np.array([self.vectors - low, high - self.vectors])
        bits = int(values.max(initial=0)).bit_length()
        self.all = self._pack(np.ones(len(ids), bool))
        self.slices = np.zeros((2, vectors.shape[1], bits, len(self.all)), np.uint64)
        for sign, dimension in np.ndindex(self.slices.shape[:2]):
            for bit in range(bits):
                self.slices[sign, dimension, bit] = self._pack((values[sign, :, dimension] >> bit & 1).astype(bool))

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits, bitorder="little")
        return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)

    def _scores(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of every row's score, least significant first: shifted slices are summed three to two."""
        terms: dict[int, list[np.ndarray]] = {}
        sign, size = (weights < 0).astype(int), np.abs(weights)
        for shift in range(int(size.max()).bit_length()):
            dimensions = np.flatnonzero(size >> shift & 1)
            for bit in range(self.slices.shape[2]):
                terms.setdefault(shift + bit, []).append(self.slices[sign[dimensions], dimensions, bit])
        scores = []
        while terms:
            here = np.concatenate(terms.pop(len(scores), [self.slices[0, 0, :0]]))
            while len(here) > 1:
                if len(here) == 2:
                    here = np.vstack([here, np.zeros_like(here[:1])])
                n = len(here) // 3 * 3
                a, b, c = here[0:n:3], here[1:n:3], here[2:n:3]
                odd = a ^ b
                terms.setdefault(len(scores) + 1, []).append(a & b | odd & c)
                here = np.vstack([odd ^ c, here[n:]])
            scores.append(here[0] if len(here) else np.zeros_like(self.all))
        return scores

    def top(self, weights: np.ndarray, k: int, own: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, ties to smaller ids, without rows of id ``own``."""
        sure, level, taken = np.zeros_like(self.all), self.all, 0
        if own is not None:
            first, last = np.searchsorted(self.ids, [own, own + 1])
            if first < last:
                mine = np.zeros(len(self.ids), bool)
                mine[first:last] = True
                level = level & ~self._pack(mine)
        for bitmap in reversed(self._scores(weights)):
            better = level & bitmap
            n = int(np.bitwise_count(better).sum())
            if taken + n > k:
                level = better
            else:
                sure, level, taken = sure | better, level & ~bitmap, taken + n
        rows = np.concatenate([self._rows(sure), self._rows(level)[: k - taken]])
        return self.ids[rows], self.vectors[rows] @ weights

    @staticmethod
    def _rows(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    lengths = pc.list_value_length(column).to_numpy()
    width = max(1, lengths.max()) if width is None else width
    if (lengths == width).all():
        return np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks]).reshape(-1, width)
    rows = column.to_pylist()
    return np.array([(row + [0] * width)[:width] for row in rows], np.int64).reshape(len(rows), width)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """(``query_id``, ``rank`` from 1, ``vec_id``, ``score``): each query's ``k`` best candidates by
    inner product, ties to the smaller id, all of them if there are fewer.

    Both inputs have ``vec_id`` (long) and ``vector`` (array of long). Rows without an id or a
    vector take no part, and a query never finds rows of its own id. Where vectors differ in
    length, missing components count as 0. Repeated queries are asked once; repeated candidates
    are separate rows.

    Rows and queries are dealt into blocks of bounded size by a hash. Every pair of blocks is one
    task's work: it builds the row block's index once, asks it all queries of the other, and
    returns at most ``k`` rows per query.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    queries = queries.where(usable).select("vec_id", "vector").dropDuplicates(["vec_id"])
    candidates = candidates.where(usable).select("vec_id", "vector")
    n_rows, asked = candidates.count() // ROWS + 1, queries.count()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_queries = max(asked // QUERIES, min(cores // n_rows, asked // FEWEST)) + 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n))
        return rows.select("*", block.alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            vectors = _matrix(right["vector"])
            block = SlicedBlock(right["vec_id"].to_numpy(), vectors)
            weights = _matrix(left["vector"], vectors.shape[1])
            for own, w in zip(left["vec_id"].to_pylist(), weights):
                ids, scores = block.top(w, k, own)
                found.append((np.full(len(ids), own), ids, scores))
        columns = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    pair = ["_rows", "_queries"]
    near = (
        dealt(queries, "_queries", n_queries, "_rows", n_rows)
        .groupBy(*pair)
        .cogroup(dealt(candidates, "_rows", n_rows, "_queries", n_queries).groupBy(*pair))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
