"""Consistent placement of records on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table, and the
shards take turns to claim their next free slot. Each then owns an equal part of the table
(to within one slot), and adding or removing a shard moves little more than that shard's
part. A record's key hashes to a slot, so placing it is one lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the lookup table: prime, and far above the number of shards, so that shares stay even.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner of every slot, as a position in ``shards``.

    ``size`` must be a prime of at least the number of shards, since a shard visits the
    slots at a fixed stride. Raises ValueError for no shards, repeated names or a bad size.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be prime, not {size}")
    at = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    stride = [xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    owner = [-1] * size
    free = size
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + stride[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def assign_shards(
    spark: SparkSession, records: DataFrame, key: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE
) -> DataFrame:
    """``records`` with the name of each one's shard in column ``shard`` (replaced if there).

    Records with equal keys share a shard, so ``key`` should tell records apart: with a key
    that a third of the records hold, one shard gets that third. Records whose key columns are all null
    are placed by their whole content instead, which spreads them. Nothing is shuffled: the
    lookup table has ``size`` rows whatever the data, and is broadcast.
    """
    records = records.drop("shard")
    owner = lookup_table(shards, size)
    slots = spark.createDataFrame(pa.table({"_slot": range(size), "shard": [shards[i] for i in owner]}))
    no_key = F.coalesce(*[F.col(c).cast("string") for c in key]).isNull()
    hashed = F.when(no_key, F.xxhash64(F.to_json(F.struct(*records.columns)))).otherwise(F.xxhash64(*key))
    placed = records.withColumn("_slot", F.pmod(hashed, F.lit(size)))
    return placed.join(F.broadcast(slots), "_slot").drop("_slot")
