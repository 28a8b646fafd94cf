"""Byte-level byte-pair encoding and decoding with a two-tier lookup.

Text is split into pre-tokens by a pattern. A minimal perfect hash over the vocabulary finds
the pre-tokens that are whole tokens, in constant time and without collisions. The others are
merged pair by pair, lowest rank first, with a heap over linked byte ranges.
"""

from __future__ import annotations

import base64
import re
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from lakemart.llm.columns import add_columns

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRE_TOKENS = regex.compile(PATTERN).findall
#: The pattern starts a new pre-token at every space before a character other than white space.
WORD_START = re.compile(r" (?=\S)")
MASK = (1 << 64) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of lines ``<base64 bytes> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def mix(value: int, seed: int) -> int:
    value = (value ^ seed * 0x9E3779B97F4A7C15) & MASK
    value = (value ^ value >> 32) * 0xD6E8FEB86659FD93 & MASK
    return value ^ value >> 32


class PerfectHash:
    """Minimal perfect hash: each of n keys has its own slot among n.

    Keys are grouped by a first hash. Each group has a seed under which a second hash sends
    its keys to free slots, found for the largest groups first; a group of one key names its
    slot outright, as a negative seed.
    """

    def __init__(self, keys: list[bytes]):
        size = len(keys)
        groups: list[list[tuple[int, bytes]]] = [[] for _ in range(size)]
        for key in keys:
            h = xxhash.xxh64_intdigest(key)
            groups[h % size].append((h, key))
        self.seeds = [0] * size
        self.keys: list[bytes | None] = [None] * size
        order = sorted((g for g in range(size) if groups[g]), key=lambda g: -len(groups[g]))
        singles = [g for g in order if len(groups[g]) == 1]
        for g in order[: len(order) - len(singles)]:
            seed = 1
            while True:
                slots = {mix(h, seed) % size for h, _ in groups[g]}
                if len(slots) == len(groups[g]) and all(self.keys[s] is None for s in slots):
                    break
                seed += 1
            self.seeds[g] = seed
            for h, key in groups[g]:
                self.keys[mix(h, seed) % size] = key
        free = (s for s in range(size) if self.keys[s] is None)
        for g, slot in zip(singles, free):
            self.seeds[g] = -slot - 1
            self.keys[slot] = groups[g][0][1]

    def slot(self, key: bytes) -> int:
        """The key's slot, or -1 for anything that isn't a key."""
        if not self.keys:
            return -1
        h = xxhash.xxh64_intdigest(key)
        seed = self.seeds[h % len(self.keys)]
        slot = -seed - 1 if seed < 0 else mix(h, seed) % len(self.keys)
        return slot if self.keys[slot] == key else -1


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens of a pre-token: the adjacent pair of lowest rank joins first, the leftmost among equals.

    Ranges of bytes are linked by their ends and starts. A heap entry packs a rank and the
    range that a join would make; entries for a range that has changed since are skipped.
    """
    size = len(piece)
    base = size + 1
    rank = ranks.get
    end = list(range(1, size + 2))  # of the range that starts here; 0 once it is part of another
    start = list(range(-1, size))  # of the range that ends here
    heap = [(r * base + i) * base + i + 2 for i in range(size - 1) if (r := rank(piece[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        rest, stop = divmod(heappop(heap), base)
        left = rest % base
        middle = end[left]
        if not middle or middle == size or end[middle] != stop:
            continue
        end[left], end[middle], start[stop] = stop, 0, left
        if stop < size and (r := rank(piece[left : end[stop]])) is not None:
            heappush(heap, (r * base + left) * base + end[stop])
        if left and (r := rank(piece[start[left] : stop])) is not None:
            heappush(heap, (r * base + start[left]) * base + stop)
    tokens, at = [], 0
    while at < size:
        tokens.append(ranks[piece[at : end[at]]])
        at = end[at]
    return tokens


class Encoder(dict):
    """Ids of words with the space before them, as packed bytes. Words and the pre-tokens that
    they consist of are worked out once and remembered, up to a bounded number of characters.
    Long words and pre-tokens are not kept."""

    MOST, LONGEST = 12_000_000, 100

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.whole = ranks, PerfectHash(list(ranks))
        self.ids = [ranks[key] for key in self.whole.keys]
        self.pieces: dict[str, bytes] = {}
        self.size = 0

    def __missing__(self, word: str) -> bytes:
        packed = self._pack(" " + word)
        if len(word) <= self.LONGEST:
            self[word] = packed
            self.size += len(word)
        return packed

    def _pack(self, text: str) -> bytes:
        return b"".join([self.pieces.get(piece) or self._piece(piece) for piece in PRE_TOKENS(text)])

    def _piece(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "surrogatepass")
        slot = self.whole.slot(raw)
        ids = [self.ids[slot]] if slot >= 0 else merge(raw, self.ranks)
        packed = array("i", ids).tobytes()
        if len(piece) <= self.LONGEST:
            self.pieces[piece] = packed
            self.size += len(piece)
        return packed

    def encode(self, text: str) -> np.ndarray:
        if self.size > self.MOST:
            self.clear()
            self.pieces.clear()
            self.size = 0
        first, *words = WORD_START.split(text)
        return np.frombuffer(self._pack(first) + b"".join(map(self.__getitem__, words)), np.int32)

    def __reduce__(self):
        return _restore, (self.ranks, self.whole, self.ids)


def _restore(ranks, whole, ids):
    encoder = Encoder.__new__(Encoder)
    encoder.ranks, encoder.whole, encoder.ids, encoder.pieces, encoder.size = ranks, whole, ids, {}, 0
    return encoder


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``documents`` with ``ids``, the token ids of the whole text (a column of that name is replaced).

    A null or empty text has no ids. Control strings in a text are ordinary text.
    """
    at, encoder = documents.columns.index(text), Encoder(ranks)

    def compute(batch: pa.RecordBatch) -> list:
        ids = [encoder.encode(x.as_py() or "") for x in batch.column(at)]
        ends = np.cumsum([0, *map(len, ids)])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))]

    return add_columns(documents, [StructField("ids", ArrayType(IntegerType()))], compute)


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that the ids stand for (a column of that name is replaced).

    Bytes, because a cut sequence of ids may end inside a character. Null and empty ids give
    no bytes; an id outside the vocabulary fails the job.
    """
    at = tokens.columns.index(ids)
    by_rank: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        by_rank[rank] = piece
    pieces = pa.array(by_rank, pa.binary())

    def compute(batch: pa.RecordBatch) -> list:
        column = batch.column(at)
        found = pieces.take(column.flatten())
        if found.null_count:
            raise ValueError("an id is not in the vocabulary")
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(column), 0).to_pylist()])
        return [pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), b"")]

    return add_columns(tokens, [StructField("decoded", BinaryType())], compute)
