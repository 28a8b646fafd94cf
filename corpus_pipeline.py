"""From raw documents to packed training sequences.

The stages run in order, each on all that the one before kept:

1. quality rules drop documents that are too short, repetitive or full of symbols;
2. a quality classifier, learnt from the labelled documents, drops what it rejects;
3. passages that an earlier document holds too are cut from the texts;
4. of each group of near duplicates one document stays;
5. the remaining texts are tokenised and packed into sequences.

``run(spark, folder)`` applies them to ``<folder>/documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import classifier, packing, simhash
from lakemart.llm.line_dedup import drop_repeated_passages
from lakemart.llm.quality_rules import judge_quality
from lakemart.llm.queries import quality_weights, tokenizer_file
from lakemart.session import read_table, run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return judge_quality(docs).where("kept").select(*docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    scored = classifier.score(docs, quality_weights(spark, sf_dir))
    return scored.where("score >= 0.5").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that lose lines get their new length."""
    shorter = drop_repeated_passages(docs)
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", n_chars.cast("long")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents. Every stage's result is stored under the
    session's checkpoint folder and read back, so a later failure does not repeat it."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
