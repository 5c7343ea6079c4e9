"""Quality of documents by logistic regression over hashed word n-grams.

Features are single words and pairs of neighbours, hashed to a fixed number of weights. A word
equal to the one before it counts as a repeat mark, and each word also occurs as its shape (letters
become one sign, other bytes stay), so that the model learns habits of bad pages rather than
their words. Weights are trained by follow-the-regularised-leader updates on a bounded sample of
labelled documents; scoring is a sparse dot product over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import fold, labelled_sample
from quarry.llm.storage import schema_with, without
from quarry.llm.words import batches_of, mix, split_words, word_hashes

MAX_EXAMPLES = 10_000
BITS = 18
# Byte classes of a word's shape: upper case, other letters and digits, every other byte itself.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[65:91] = 65
SHAPE[97:123] = SHAPE[48:58] = SHAPE[128:] = 97


def text_features(texts: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts in one array, and where each text's features start."""
    words = split_words(texts)
    lower = split_words(texts, lower=True)
    hashes = word_hashes(lower)
    row = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    follows = np.zeros(len(hashes), bool)
    follows[1:] = row[1:] == row[:-1]
    repeat = follows.copy()
    repeat[1:] &= hashes[1:] == hashes[:-1]
    hashes[repeat] = np.uint64(1)
    # A shape is told by the classes of a word's first byte and its last two.
    last = SHAPE[words.data[words.ends - 1]].astype(np.uint64)
    before = SHAPE[words.data[np.maximum(words.ends - 2, words.starts)]].astype(np.uint64)
    shape = last << np.uint64(16) | before << np.uint64(8) | SHAPE[words.data[words.starts]].astype(np.uint64)
    pair = np.where(follows, mix(np.roll(hashes, 1) * np.uint64(3) + hashes), np.uint64(2))
    features = np.stack([mix(hashes), pair, mix(shape + np.uint64(1 << 40))], axis=1) >> np.uint64(64 - bits)
    return features.reshape(-1).astype(np.int64), words.rows * 3


class FtrlModel:
    """Logistic regression trained by follow-the-regularised-leader with per-weight rates."""

    def __init__(self, bits: int = BITS, alpha: float = 0.5, beta: float = 1.0,
                 l1: float = 0.01, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << bits), np.zeros(1 << bits)
        self.bias = 0.0

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, features: np.ndarray, label: int) -> None:
        """One update; feature values are square roots of counts, scaled to a unit vector."""
        at, counts = np.unique(features, return_counts=True)
        values = np.sqrt(counts / max(len(features), 1))
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(values @ weights + self.bias, -30, 30))) - label
        self.bias -= 0.02 * error
        gradient = error * values
        squares = gradient ** 2
        self.z[at] += gradient - (np.sqrt(self.n[at] + squares) - np.sqrt(self.n[at])) / self.alpha * weights
        self.n[at] += squares


def train(texts: pa.Array, labels: np.ndarray, updates: int = 10_000) -> tuple[np.ndarray, float]:
    """Weights and bias from labelled texts, after at least three passes over them and
    ``updates`` updates in all. Without examples every score is 0.5."""
    model = FtrlModel()
    examples = []
    for i in range(0, len(texts), 256):
        features, rows = text_features(texts.slice(i, 256))
        examples += [features[a:b].astype(np.int32) for a, b in zip(rows[:-1], rows[1:])]
    for turn in range(max(3, -(-updates // max(len(examples), 1)))):
        for i in np.random.default_rng(turn).permutation(len(examples)):
            model.learn(examples[i], labels[i])
    return model.weights().astype(np.float32), model.bias


def score_texts(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each text, by the same unit vectors as in training."""
    features, rows = text_features(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    order = np.sort(row * len(weights) + features)
    first = np.flatnonzero(np.diff(order, prepend=-1))
    counts = np.diff(first, append=len(order))
    row, at = order[first] // len(weights), order[first] % len(weights)
    values = np.sqrt(counts / np.diff(rows)[row])
    margin = np.bincount(row, values * weights[at], len(texts)) + bias
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def score_quality(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """Add ``quality`` (0 to 1) to every document, without a shuffle. NULL and empty texts score
    by the bias alone; a column of that name is replaced, all others stay."""
    docs = without(docs, "quality")
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score_texts(batch.column("text"), shared.value, bias))],
                [*batch.schema.names, "quality"])

    return docs.mapInArrow(scored, schema_with(docs, "quality double"))


def quality_scores(spark: SparkSession, folder: str, max_examples: int = MAX_EXAMPLES,
                   threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from at most ``max_examples`` labels outside fold 0 of 5."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality", max_examples)
    model = train(found["text"].combine_chunks(), found["label"].to_numpy())
    return score_quality(docs, *model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= threshold).cast("int").alias("predicted"))
