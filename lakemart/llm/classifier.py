"""Text classifier on hashed word n-grams: logistic regression by follow-the-regularised-leader.

Words and word pairs hash into a weight vector of fixed size, so a model is as large for any
vocabulary. A text's score is the sparse dot product of its n-grams with the weights. Learning
visits the examples one by one with a step per weight, and leaves most weights at zero.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from lakemart.llm.columns import add_columns, text_or_empty

#: A word, or a run of punctuation.
TOKENS = re.compile(r"\w+|[^\w\s]+")
SIZE_BITS = 18
#: The first two weights belong to every text and to n-grams met again in their text.
ALWAYS, AGAIN, RESERVED = 0, 1, 2


class WordHashes(dict):
    """Hash of each word, remembered up to a bounded number of words."""

    MOST = 200_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def ngrams(text: str, hashes: dict[str, int]) -> np.ndarray:
    """The weights that a text's distinct words and word pairs hash to."""
    words = TOKENS.findall(text.lower())
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (one[1:] >> np.uint64(7))
    every = np.concatenate([one, two * np.uint64(0xC2B2AE3D27D4EB4F)]) >> np.uint64(64 - SIZE_BITS)
    return every.astype(np.int32)


def features(text: str, hashes: dict[str, int]) -> tuple[np.ndarray, float]:
    """Positions of a text's distinct n-grams, and the share of its n-grams that are repeats."""
    every = ngrams(text, hashes)
    distinct = np.unique(every)
    distinct = distinct[distinct >= RESERVED]
    return distinct, 1 - len(distinct) / max(1, len(every))


def vector(distinct: np.ndarray, again: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the non-zero features. N-grams are scaled so that long and short texts weigh alike."""
    at = np.concatenate([np.array([ALWAYS, AGAIN], np.int32), distinct])
    values = np.full(len(at), 1 / np.sqrt(max(1, len(distinct))))
    values[ALWAYS], values[AGAIN] = 1, again
    return at, values


@dataclass(frozen=True)
class Learning:
    """Step size, its damping, the two penalties, and passes over the examples.

    ``max_examples`` bounds what one model learns from: labelled rows beyond it are left out
    by a hash of their id, and more of them would hardly change a model of this size.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    passes: int = 4
    max_examples: int = 20_000


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], how: Learning = Learning()) -> np.ndarray:
    """Weights learnt from (label, positions, values), in the order given."""
    z, n = np.zeros(1 << SIZE_BITS), np.zeros(1 << SIZE_BITS)

    def weights(z, n):
        shrunk = np.sign(z) * np.maximum(np.abs(z) - how.l1, 0)
        return -shrunk / ((how.beta + np.sqrt(n)) / how.alpha + how.l2)

    for _ in range(how.passes):
        for label, at, x in examples:
            w = weights(z[at], n[at])
            slope = (probability(w @ x) - label) * x
            squared = n[at] + slope**2
            z[at] += slope - (np.sqrt(squared) - np.sqrt(n[at])) / how.alpha * w
            n[at] = squared
    return weights(z, n).astype(np.float32)


def probability(score: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def train(
    documents: DataFrame, labels: DataFrame, how: Learning = Learning(), key: str = "doc_id", text: str = "text"
) -> np.ndarray:
    """The weights of a classifier of ``documents`` by the 0 or 1 in ``labels`` (``key``, ``label``).

    Rows with a null key or label, and labels without a document, take no part; without any
    example all weights are 0. Texts are hashed where they lie; only the hashed n-grams of at
    most ``how.max_examples`` rows meet in the one task that learns, and one weight vector of
    fixed size reaches the driver.
    """
    labels = labels.select(F.col(key).alias("_key"), F.col("label").cast("int").alias("_label")).dropna()
    chosen = labels.orderBy(F.xxhash64("_key"), "_key", "_label").limit(how.max_examples)
    found = documents.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(
        "_key", "_label", text_or_empty(text).alias("_text")
    )
    hashes = WordHashes()

    def hashed(batch: pa.RecordBatch) -> list:
        positions, again = zip(*(features(x.as_py(), hashes) for x in batch.column(2))) if len(batch) else ((), ())
        return [pa.array(positions, pa.list_(pa.int32())), pa.array(again, pa.float64())]

    fields = [StructField("positions", ArrayType(IntegerType())), StructField("again", DoubleType())]
    examples = add_columns(found, fields, hashed).drop("_text")

    def learn(batches):
        rows = [
            (label, *vector(np.asarray(at, np.int32), again))
            for b in batches
            for label, at, again in zip(b["_label"], b["positions"], b["again"])
        ]
        yield pd.DataFrame({"weights": [fit(rows, how).tobytes()]})

    ordered = examples.repartition(1).sortWithinPartitions(F.xxhash64("_key"), "_key", "_label", "positions")
    learnt = ordered.mapInPandas(learn, "weights binary").first()
    return np.frombuffer(learnt["weights"], np.float32) if learnt else np.zeros(1 << SIZE_BITS, np.float32)


def score(documents: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, the probability of label 1 (a column of that name is replaced).

    The whole text counts, and nothing else of the row. A null text counts as empty, and an
    empty one gets the score of a text with no n-grams.
    """
    at = documents.columns.index(text)
    hashes = WordHashes()

    def compute(batch: pa.RecordBatch) -> list:
        scores = []
        for x in batch.column(at):
            positions, values = vector(*features(x.as_py() or "", hashes))
            scores.append(probability(weights[positions] @ values))
        return [pa.array(scores, pa.float64())]

    return add_columns(documents, [StructField("score", DoubleType())], compute)
