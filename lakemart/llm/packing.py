"""Packing of tokenised documents into training sequences of fixed capacity.

Lengths are whole numbers up to the capacity, so a plan needs only how many pieces there are
of each length. Pieces above a third of the capacity go at most two to a sequence and are
matched greedily, the longest first, each with the longest partner that fits. Shorter pieces
then go, the longest first, into the smallest gap that takes them. Spark numbers the pieces of
each length and looks their places up in the plan.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField
from tokenizers import Tokenizer

from lakemart.llm.columns import add_columns, stored

CAPACITY = 2_048
END_OF_TEXT = 0
#: A word and the marks after it are tokenised apart, and case does not count. This holds for
#: these letters, which lower-casing and normalising leave single letters, and for ASCII marks
#: without the apostrophe, which may start an ending.
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
#: Pieces of one length that one task numbers.
NUMBERED = 10_000


class Tokens:
    """Token ids of text chunks as packed bytes. Distinct chunks are tokenised once and
    remembered, up to a bounded number of characters; long chunks are not kept."""

    MOST, LONGEST = 12_000_000, 100

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the machine already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts. White space separates tokens, so chunks between spaces stand for themselves."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if self.size > self.MOST:
            self.known, self.size = {}, 0
        before = len(self.known)
        self._learn(set(chain.from_iterable(split)).difference(self.known))
        ids = [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]
        for chunk in list(islice(reversed(self.known), len(self.known) - before)):
            if len(chunk) > self.LONGEST:
                del self.known[chunk]
            else:
                self.size += len(chunk)
        return ids

    def _learn(self, new: set[str]) -> None:
        """Tokenise new chunks: plain words all in one text, which splits where a token ends a word."""
        known = self.known
        plain = {chunk: (m[1].lower(), m[2]) for chunk in new if (m := WORD(chunk))}
        words = list({word for word, _ in plain.values()}.difference(known, [""]))
        joined = [" ".join(words[i : i + 200]) for i in range(0, len(words), 200)]
        encoded = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.array([i for text in encoded for i in text.ids], "<u4")
        ends, packed, start = (np.flatnonzero(self.ends_word[ids]) + 1) * 4, ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            known[word] = packed[start:end]
            start = end
        rest = list({"", *(marks for _, marks in plain.values()), *new.difference(plain)}.difference(known))
        for chunk, encoded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[chunk] = np.array(encoded.ids, "<u4").tobytes()
        for chunk, (word, marks) in plain.items():
            known[chunk] = known[word] + known[marks]


def tokenise(documents: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``documents`` with ``ids``, the whole text's token ids and an end-of-text id, as packed
    little-endian unsigned 32-bit numbers (a column of that name is replaced).

    ``definition`` is the JSON text of a tokenizer that drops white space. A null text counts
    as empty and gives the end-of-text id alone.
    """
    at, end = documents.columns.index(text), np.array([END_OF_TEXT], "<u4").tobytes()
    loaded: list[Tokens] = []

    def compute(batch: pa.RecordBatch) -> list:
        tokens = loaded[0] if loaded else loaded.append(Tokens(definition)) or loaded[0]
        texts = [x.as_py() or "" for x in batch.column(at)]
        ids = [x + end for i in range(0, len(texts), 500) for x in tokens.encode(texts[i : i + 500])]
        return [pa.array(ids, pa.binary())]

    return add_columns(documents, [StructField("ids", BinaryType())], compute)


def cut(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of at most ``capacity`` ids: ``ids`` becomes the piece's own, with ``piece``
    (from 0), ``start`` (ids of the document before it) and ``length``. Only longer documents are cut."""
    n = F.octet_length("ids") / 4
    pieces = documents.withColumn("piece", F.explode(F.sequence(F.lit(0), ((n - 1) / capacity).cast("int"))))
    ids = F.substring("ids", F.col("piece") * (4 * capacity) + 1, F.lit(4 * capacity))
    return pieces.withColumns({"ids": ids, "start": F.col("piece").cast("long") * capacity}).withColumn(
        "length", (F.octet_length("ids") / 4).cast("long")
    )


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as rows (length, first, last, sequence, each, offset).

    The pieces of that length numbered ``first`` to ``last`` go ``each`` to a sequence, from
    ``sequence`` on, side by side from ``offset``. There are a few thousand rows at most,
    however many pieces there are.
    """
    left = {length: n for length, n in counts.items() if n}
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs of (first sequence, how many)
    sizes: list[int] = []  # the gaps that exist, in order
    rows = []
    sequences = 0

    def place(length: int, n: int, sequence: int, each: int, offset: int):
        rows.append((length, placed[length], placed[length] + n - 1, sequence, each, offset))
        placed[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int):
        if gap and n:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((sequence, n))

    large = sorted(length for length in left if length > capacity // 3)
    while large:
        longest = large[-1]
        fitting = bisect_left(large, capacity - longest + 1) - 1
        partner = large[fitting] if fitting >= 0 else 0
        if partner == longest and left[longest] == 1:
            partner = large[fitting - 1] if fitting else 0
        if partner == longest:
            n = left[longest] // 2
            place(longest, 2 * n, sequences, 2, 0)
        else:
            n = min(left[longest], left[partner]) if partner else left[longest]
            place(longest, n, sequences, 1, 0)
            if partner:
                place(partner, n, sequences, 1, longest)
        leave(capacity - longest - partner, sequences, n)
        sequences += n
        large = [length for length in large if left[length]]

    for length in sorted((length for length in left if length <= capacity // 3), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del sizes[at]
            each = min(gap // length, left[length])
            used = min(n, left[length] // each)
            place(length, used * each, first, each, capacity - gap)
            leave(gap - each * length, first, used)
            leave(gap, first + used, n - used)
    return rows


def pack(spark: SparkSession, pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in as few sequences as the method finds.

    ``length`` is from 1 to ``capacity``; ``order`` names columns that tell pieces apart (equal
    ones may swap places). ``pieces`` is read several times, so it should be a stored table.
    The counts by length and the plan have a bounded number of rows. Pieces of a common length
    are spread over tasks by a hash and numbered there.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    rows = plan(counts, capacity) or [(0, 0, 0, 0, 1, 0)]
    names = ("_length", "_first", "_last", "_sequence", "_each", "_offset")
    places = spark.createDataFrame(pa.table(dict(zip(names, map(list, zip(*rows))))))

    part = F.pmod(F.xxhash64(*order), F.lit(max(counts.values(), default=0) // NUMBERED + 1))
    pieces = pieces.withColumn("_part", part)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "_part").count().select(
        "length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    own = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1
    numbered = pieces.withColumn("_own", own).join(starts, ["length", "_part"]).withColumn("_n", F.col("_own") + F.col("_before"))
    found = numbered.join(
        F.broadcast(places), (F.col("length") == F.col("_length")) & F.col("_n").between(F.col("_first"), F.col("_last"))
    )
    along = F.col("_n") - F.col("_first")
    return found.select(
        *[c for c in pieces.columns if c not in ("_part", "sequence_id", "offset")],
        (F.col("_sequence") + F.floor(along / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + along % F.col("_each") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(
    spark: SparkSession,
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    key: str = "doc_id",
    text: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """Every document as pieces in training sequences: ``key``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` and, unless left out, the piece's packed ``ids``.

    Every row is packed, repeated ones too. The pieces are stored once in the session's
    checkpoint folder, so texts are tokenised once.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokens = tokenise(documents.select(key, F.col(text).alias("_text")), definition, "_text").drop("_text")
    pieces = cut(tokens, capacity).withColumn("ids_crc32", F.crc32("ids"))
    columns = [key, "piece", "start", "length", "ids_crc32"]
    pieces = stored(pieces.select(*columns, *["ids"] * keep_ids))
    return pack(spark, pieces, [key, "piece", "ids_crc32"], capacity)
