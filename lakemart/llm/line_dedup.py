"""Removal of passages that occur in more than one place, by windows of three lines.

The hash of every three consecutive lines is looked up across the whole corpus. The first
place where a window occurs keeps its lines; at every later place its lines go, and windows
that overlap remove their union. A text of one or two lines is a single window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.columns import content_hash, let, text_or_empty

WINDOW = 3


def line_windows(text: Column) -> Column:
    """Array of (``hash``, ``check``, ``first``, ``last``) over a text's windows of three lines, or
    over its single window of fewer.

    Lines of white space alone are skipped over; line numbers count all lines from 0. The
    second hash makes it safe to compare windows across a very large corpus.
    """
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(F.trim(line).alias("line"), i.alias("at")))
    lines = F.filter(numbered, lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"))

    def windows(own: Column) -> Column:
        def window(i: Column) -> Column:
            three = [F.get(own, i + k)["line"] for k in range(WINDOW)]
            return F.struct(
                F.xxhash64(*three).alias("hash"),
                F.hash(*three).alias("check"),
                F.get(own, i)["at"].alias("first"),
                F.get(own, F.least(i + WINDOW, F.size(own)) - 1)["at"].alias("last"),
            )

        starts = F.when(F.size(own) > 0, F.sequence(F.lit(0), F.greatest(F.size(own) - WINDOW, F.lit(0))))
        return F.transform(starts, window)

    return let(lines, windows)


def lines_outside(text: Column, spans: Column) -> Column:
    """The lines of a text outside the (``first``, ``last``) spans, which are windows in order."""

    def gaps(lines: Column) -> Column:
        end = F.struct(F.size(lines).alias("first"), F.size(lines).alias("last"))

        def gap(span: Column, k: Column) -> Column:
            start = F.when(k > 0, F.get(spans, k - 1)["last"] + 1).otherwise(F.lit(0))
            return F.slice(lines, start + 1, F.greatest(span["first"] - start, F.lit(0)))

        return F.flatten(F.transform(F.concat(spans, F.array(end)), gap))

    return let(F.split(text, "\n"), gaps)


def drop_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with the later occurrences of repeated three-line windows cut from ``text``,
    and ``n_removed_lines``, the number of lines cut.

    Order is by ``key``, then place in the text, so the document with the smallest key keeps a
    shared passage; rows without a key come last. A passage repeated inside one document keeps
    its first place. A text under three lines (blank ones not counted) is cut only as a whole,
    if an earlier text has the same lines and no others. A null text stays null. Rows equal in key and text are one document and get the same result.
    No document is dropped, though its text may become empty.

    Only hashes and line numbers are shuffled to find the windows. The count and first place
    of each window are combined on the map side, so a passage in a third of all documents
    costs one row per task.
    """
    identity = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), content_hash(text).alias("content"))
    places = documents.select(identity.alias("_doc"), F.explode(line_windows(text_or_empty(text))).alias("_w")).select(
        "_doc", "_w.*"
    )
    repeated = (
        places.groupBy("hash", "check")
        .agg(F.min(F.struct("_doc", "first")).alias("_kept"), F.max(F.struct("_doc", "first")).alias("_latest"))
        .where(F.col("_kept") != F.col("_latest"))
        .drop("_latest")
    )
    later = places.join(repeated, ["hash", "check"]).where(F.struct("_doc", "first") != F.col("_kept"))
    covered = later.groupBy("_doc").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("_spans"))
    covered = covered.select(F.col("_doc.key").alias("_key"), F.col("_doc.content").alias("_content"), "_spans")
    marked = documents.withColumn("_own", content_hash(text)).join(
        covered, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_own") == F.col("_content")), "left"
    )
    left = F.when(F.col("_spans").isNotNull(), lines_outside(F.col(text), F.col("_spans")))
    n_lines = F.size(F.split(text, "\n"))
    return marked.withColumn("_left", left).select(
        *[F.coalesce(F.array_join("_left", "\n"), text).alias(c) if c == text else F.col(c) for c in documents.columns if c != "n_removed_lines"],
        F.when(F.col("_left").isNull(), 0).otherwise(n_lines - F.size("_left")).cast("long").alias("n_removed_lines"),
    )
