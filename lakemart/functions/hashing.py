"""Key and fingerprint expressions.

Surrogate keys are Spark's ``xxhash64`` (seed 42, chained argument by argument) over the
*text* of each key part, so a dimension and a fact that share a key spec always agree,
whatever the numeric type of the part. Parts are coalesced first because ``xxhash64``
silently skips null arguments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions._cols import as_col


def surrogate_key(*parts, null_as: str = "") -> Column:
    """64-bit key over the string form of ``parts``; a null part hashes as ``null_as``."""
    return F.xxhash64(*[F.coalesce(as_col(p).cast("string"), F.lit(null_as)) for p in parts])


def row_fingerprint(*cols) -> Column:
    """SHA-256 hex of an unambiguous encoding of ``cols``.

    Each value is written as ``N`` when null, else ``S<length>:<text>``, so null and
    empty text differ and a value cannot slide from one column into the next.
    """
    pieces = []
    for c in cols:
        s = as_col(c).cast("string")
        pieces.append(
            F.when(s.isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("S"), F.length(s).cast("string"), F.lit(":"), s)
            )
        )
    return F.sha2(F.concat(*pieces), 256)
