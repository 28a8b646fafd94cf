"""Near-duplicate documents by one-permutation MinHash, confirmed on whole shingle sets.

One hash of every shingle fills all bins of a document's signature: a bin keeps the least hash
that falls into it, and an empty bin takes over that of a full one, found in an order of the
bin's own. Documents whose signatures agree in a whole band of bins meet in a bucket. There they
are compared with the bucket's centre, not with each other; only where a bucket still holds
separate groups are its members compared block by block.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from lakemart.llm.columns import add_columns, content_hash, stored, text_or_empty
from lakemart.llm.components import connected_components

SHINGLE, PERCENT = 5, 80
#: A pair with 80 % in common misses all of these bands once in 300,000 times.
BANDS, ROWS = 42, 6
BINS = BANDS * ROWS
#: Members and shingles that a block of a large group holds, and the size up to which buckets are
#: compared by themselves.
BLOCK_NODES, BLOCK_SHINGLES, SMALL_BUCKET = 512, 500_000, 64
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit numbers over all their bits."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(33)


#: For each bin, a number for every other; an empty bin copies the full one with the least.
TURNS = mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64) * FACTOR).reshape(BINS, BINS)


class WordHashes(dict):
    """Hashes of words, remembered up to a bounded number of words of bounded length."""

    MOST, LONGEST = 300_000, 64

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.clear()
            self[word] = value
        return value


WORDS = WordHashes()


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, ASCII case aside. A text of fewer words
    is one shingle; a text without words has none."""
    words = text.lower().split()  # for bytes, white space and case are those of ASCII
    hashes = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    length = min(shingle, len(words))
    if not length:
        return hashes
    runs = hashes[: len(words) - length + 1]
    for k in range(1, length):
        runs = runs * FACTOR + hashes[k : len(words) - length + 1 + k]
    return np.unique(mix(runs))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least hash in each bin, for a sorted set that isn't empty."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full, values = bins[first], np.zeros(BINS, np.uint64)
    values[full] = hashes[first]
    if len(full) < BINS:
        free = np.ones(BINS, bool)
        free[full] = False
        free = np.flatnonzero(free)
        values[free] = hashes[first[TURNS[np.ix_(free, full)].argmin(axis=1)]]
    return values


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One number per band of each signature, different for equal bins in different bands."""
    bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), BANDS))
    for row in range(ROWS):
        bands = mix(bands * FACTOR + signatures[:, row::ROWS])
    return bands


def signatures(documents: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(``key``, ``content``, ``n_shingles``, ``node``, ``bands``): the size and a hash of each document's
    shingle set, null for an empty one, with its band hashes. ``content`` is a hash of the text."""

    def compute(batch: pa.RecordBatch) -> list:
        sets = [shingle_set(x.as_buffer().to_pybytes(), shingle) for x in batch.column(2)]
        used = [s for s in sets if len(s)]
        bands = band_hashes(np.array([signature(s) for s in used], np.uint64).reshape(-1, BINS))
        nodes = [int.from_bytes(xxhash.xxh3_64_digest(s.tobytes()), "big", signed=True) if len(s) else None for s in sets]
        ends = np.cumsum([0, *(BANDS * bool(len(s)) for s in sets)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))
        return [pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64()), lists]

    fields = [StructField("n_shingles", LongType()), StructField("node", LongType()), StructField("bands", ArrayType(LongType()))]
    texts = documents.select(F.col(key).alias("key"), content_hash(text).alias("content"), text_or_empty(text).alias("text"))
    return add_columns(texts, fields, compute, drop=["text"])


def whole_sets(documents: DataFrame, wanted: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(``node``, ``shingles``): packed shingle hashes of the documents that ``wanted`` names by
    ``node``, ``key`` and ``content``."""

    def compute(batch: pa.RecordBatch) -> list:
        return [pa.array([shingle_set(x.as_buffer().to_pybytes(), shingle).tobytes() for x in batch.column(1)], pa.binary())]

    texts = documents.select(F.col(key).alias("own"), content_hash(text).alias("hash"), text_or_empty(text).alias("text"))
    found = wanted.join(texts, F.col("own").eqNullSafe(F.col("key")) & (F.col("hash") == F.col("content")))
    once = found.select("node", "text").dropDuplicates(["node"])
    return add_columns(once, [StructField("shingles", BinaryType())], compute, drop=["text"])


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose whole sets have at least ``percent`` of their union in common."""

    def alike(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.toDF("b", "second"), "b").join(sets.toDF("a", "first"), "a")
    return both.select("a", "b", "first", "second").mapInArrow(alike, "a long, b long")


def joining_pairs(nodes: list[int], roots: list[int], packed: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Linked pairs that join sets of different ``roots``: enough of them to join all that links join."""
    sets = [np.frombuffer(x, np.uint64) for x in packed]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    group, own = np.unique(roots, return_inverse=True)[1], np.zeros(len(values), np.int32)
    pairs = []
    for i in range(len(sets) - 1):
        later = slice(i + 1, None)
        if (group[later] == group[i]).all():
            continue
        mine = at[starts[i] : starts[i + 1]]
        own[mine] = 1
        common = np.add.reduceat(own[at[starts[i + 1] :]], starts[later] - starts[i + 1])
        own[mine] = 0
        linked = 100 * common >= percent * (sizes[i] + sizes[later] - common)
        for j in i + 1 + np.flatnonzero(linked & (group[later] != group[i])):
            if group[j] != group[i]:
                pairs.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
    return pairs


def compare_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(``a``, ``b``): links that join all nodes of different ``root`` which links inside a ``group`` join.

    ``members`` has ``group``, ``node``, ``n_shingles`` and ``root``. A large group is dealt into blocks of
    bounded size, and every two blocks meet in one task, so a set is moved once per block, not
    once per pair, and no task holds more than two blocks.
    """
    parts = F.greatest(F.count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = members.groupBy("group").agg(F.ceil(parts).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = members.join(blocks, "group").withColumn("mine", mine)
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).where("mine != other or blocks = 1")
    meeting = F.xxhash64("group", F.least("mine", "other"), F.greatest("mine", "other"))
    together = dealt.select(meeting.alias("meeting"), "node", "root").join(sets, "node").select("meeting", "node", "root", "shingles")

    def compare(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, met in groupby(rows, itemgetter(0)):
            _, nodes, roots, packed = zip(*met)
            pairs = joining_pairs(nodes, roots, packed, percent)
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*pairs)], names=["a", "b"])

    return together.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long")


def links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(``a``, ``b``): confirmed links that join all nodes which links between members of a bucket join.

    ``members`` has ``bucket``, ``node``, ``n_shingles`` and, for the whole bucket, its smallest
    node ``centre`` and ``size``. First, each node is compared with the centre that it meets in
    most buckets, which joins most groups of copies at one comparison for each. Then the members of
    every bucket that still holds nodes of several groups are compared with each other.

    Near copies meet in many buckets. So buckets with the same members are compared once, and a large
    one together with the largest bucket that most of its members are in.
    """
    met = members.where("node != centre").groupBy("node", "centre").count()
    pairs = met.groupBy("node").agg(F.max_by("centre", F.struct("count", "centre")).alias("a")).select("a", F.col("node").alias("b"))
    found = stored(confirm(pairs, sets, percent))
    labelled = members.join(connected_components(found), "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = labelled.groupBy("bucket").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.bit_xor(F.xxhash64("node")).alias("same")
    )
    still = stored(labelled.join(split.where("low < high").select("bucket", "same"), "bucket"))
    largest = still.groupBy("node").agg(F.max(F.struct("size", "bucket")).alias("largest"))
    shared = still.where(F.col("size") > SMALL_BUCKET).join(largest, "node").groupBy("bucket", F.col("largest.bucket").alias("into")).count()
    merged = shared.groupBy("bucket").agg(F.max_by("into", F.struct("count", "into")).alias("into"))
    groups = still.join(merged, "bucket", "left").select(F.coalesce("into", "same").alias("group"), "node", "n_shingles", "root").distinct()
    return found.union(stored(compare_groups(groups, sets, percent)))


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """(``key``, ``n_shingles``, ``component``): the size of each document's set of distinct word
    shingles, and the smallest key that it reaches through links, its own included.

    Documents are linked if at least ``percent`` of the union of their sets is common to both.
    Words end at ASCII white space and ASCII case does not count. A null, empty or blank text has
    no shingles and is linked with nothing. Repeated rows give repeated results, and rows that
    share a key are documents of their own; a row without a key gets the component's smallest
    key, or null if there is none. Equal sets are searched for once.
    """
    prints = stored(signatures(documents, key, text, shingle))
    nodes = prints.where("node is not null").dropDuplicates(["node"])
    entries = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("size")).where("size > 1")
    members = stored(entries.join(shared, "bucket"))
    wanted = nodes.select("node", "key", "content").join(members.select("node").distinct(), "node")
    sets = stored(whole_sets(documents, wanted, key, text, shingle))
    groups = connected_components(links(members, sets, percent))

    least = prints.where("node is not null").groupBy("node").agg(F.min("key").alias("least"))
    rooted = stored(least.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    components = rooted.groupBy("root").agg(F.min("least").alias("component"))
    found = prints.join(rooted.join(components, "root").select("node", "component"), "node", "left")
    return found.select("key", "n_shingles", F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component")).alias("component"))
