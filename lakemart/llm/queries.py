"""Each corpus operation applied to the raw tables of a folder.

Every function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import byte_bpe, classifier, filter_audit, minhash, packing
from lakemart.llm.html_text import extract_text
from lakemart.llm.line_dedup import drop_repeated_passages
from lakemart.llm.quality_rules import judge_quality
from lakemart.llm.sharding import assign_shards
from lakemart.llm.simhash import near_duplicates
from lakemart.llm.vector_topk import quantise, top_k
from lakemart.session import read_table

SHARDS = [f"shard-{i:04d}" for i in range(256)]


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the training shard each belongs to."""
    return assign_shards(spark, read_table(spark, root, "documents"), ["doc_id"], SHARDS)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality counts and whether the rules keep it."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return judge_quality(documents).drop("text")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document holds too."""
    return drop_repeated_passages(read_table(spark, root, "documents"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select(
        F.col("key").alias("doc_id"),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def quality_weights(spark: SparkSession, root: str) -> np.ndarray:
    """A quality classifier learnt from the labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").where(~held_out())
    return classifier.train(read_table(spark, root, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def held_out():
    """A third of the documents, by a checksum of their id, from whose labels nothing is learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality by the classifier, from its text alone."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = classifier.score(documents, quality_weights(spark, root)).drop("text")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and hashes."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(documents, ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector by id, the 20 others with the highest inner product."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", quantise("embedding").alias("vector"))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(
        spark, read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"), keep_ids=False
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of distinct word pairs, the smallest id among the documents that share
    most of them, and whether it is the one to keep."""
    found = minhash.near_duplicates(read_table(spark, root, "documents"), shingle=2)
    return found.select(
        F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("key") == F.col("component")).alias("kept")
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from the documents of each language, step by step in every order.

    The filters go by letters: A for short texts, B repetitive, C shouting, D symbols, E copies.
    """
    documents = read_table(spark, root, "documents").withColumn("lang", F.coalesce("lang", F.lit("")))
    outcomes = filter_audit.count_outcomes(documents, read_table(spark, root, "labels"))
    letters = dict(zip(filter_audit.CHECKS, "ABCDE"))
    found = filter_audit.audit(outcomes.withColumnsRenamed(letters), list("ABCDE"), "part", losses=["good", "toxic"])
    return found.withColumn("filter_order", F.array_join("filter_order", ""))
