"""Which languages a text is written in, and in what proportions.

For each language, the probabilities of four-byte sequences are learned from labelled texts. A text is taken as a mixture of
languages, whose proportions expectation-maximisation estimates. More languages always fit a little better, so each one has
to raise the log-likelihood by a penalty to be kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import fold
from quarry.llm.storage import schema_with, without
from quarry.llm.words import IN_TERM, LOWER, batches_of, mix, text_bytes
from quarry.operators.topk import top_k_per_group

MAX_EXAMPLES = 2000  # per language
BUCKETS = 1 << 16
SMOOTHING = 0.1
ROUNDS = 12
UNKNOWN = "und"

# Letters and non-ASCII bytes. All others count as one space, so figures and markup say nothing about the language.
IN_NAME = IN_TERM.copy()
IN_NAME[48:58] = False


def sequence_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and count of the four-byte sequences of every text that hold a letter. Letters are in lower case as far as
    A-Z go; each run of other bytes is one space, and texts begin with two, so that one letter makes a sequence."""
    data, offsets = text_bytes(texts)
    letters = np.zeros(len(data) + 3 * len(texts), bool)
    at = np.arange(len(data)) + np.repeat(3 * np.arange(len(texts)) + 2, np.diff(offsets))
    letters[at] = IN_NAME[data]
    padded = np.full(len(letters), 32, np.uint8)
    padded[at] = np.where(letters[at], LOWER[data], 32)
    begins = offsets[:-1] + 3 * np.arange(len(texts))
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    kept[begins] = kept[begins + 1] = True
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets) + 3)[kept]
    padded, letters = padded[kept], letters[kept]
    if len(padded) < 4:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    four = np.ndarray(len(padded) - 3, np.uint32, padded, strides=(1,)).astype(np.uint64)
    whole = (rows[3:] == rows[:-3]) & (letters[1:-2] | letters[2:-1])
    buckets = (mix(four[whole]) % np.uint64(BUCKETS)).astype(np.int64)
    pairs, counts = np.unique(rows[:-3][whole] * BUCKETS + buckets, return_counts=True)
    return *np.divmod(pairs, BUCKETS), counts


class Languages(NamedTuple):
    """Language names, and the probability of each bucket (rows) in each language."""

    names: list[str]
    chances: np.ndarray


def learn_languages(docs: DataFrame, label: str = "lang", max_examples: int = MAX_EXAMPLES, folds: int = 5) -> Languages:
    """Learn every language that occurs in ``label``, from at most ``max_examples`` texts of each outside fold 0, chosen by a
    hash of their id. Rows without id, text or label teach nothing."""
    labelled = docs.select("doc_id", F.col(label).alias("name")).where(
        F.col("doc_id").isNotNull() & F.col("text").isNotNull() & F.col("name").isNotNull() & (fold(F.col("doc_id"), folds) != 0))
    # Chosen among parts of each language first, so that no task sees one language's documents whole.
    order = [F.xxhash64("doc_id"), F.asc("doc_id")]
    parts = labelled.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(256)))
    chosen = top_k_per_group(top_k_per_group(parts, ["name", "part"], order, max_examples), ["name"], order, max_examples)
    chosen = chosen.select("doc_id", "name").distinct()
    examples = (docs.select("doc_id", "text", F.col(label).alias("label")).join(F.broadcast(chosen), "doc_id")
                .where(F.col("label") == F.col("name")).select("name", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches_of(batches, "text"):
            names = batch.column("name").dictionary_encode()
            rows, buckets, counts = sequence_counts(batch.column("text"))
            kinds = names.indices.to_numpy()[rows]
            for i, name in enumerate(names.dictionary.to_pylist()):
                found = np.bincount(buckets[kinds == i], counts[kinds == i], BUCKETS)
                totals[name] = totals[name] + found if name in totals else found
        for name, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(found[at].astype(np.int64))],
                                             ["name", "bucket", "n"])

    counts = examples.mapInArrow(count, "name string, bucket bigint, n bigint").groupBy("name", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["name"].to_pylist()))
    table = np.full((BUCKETS, len(names)), SMOOTHING)
    at = pc.index_in(counts["name"], pa.array(names, pa.string())).to_numpy()
    table[counts["bucket"].to_numpy(), at] += counts["n"].to_numpy()
    return Languages(names, (table / table.sum(axis=0)).astype(np.float32))


def proportions(chances: np.ndarray, counts: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for several texts at once: each one's language proportions and log-likelihood. A text's
    sequences start at ``starts``, with their chances per language; ``allowed`` marks each text's possible languages."""
    lengths = np.diff(np.append(starts, len(counts)))
    totals = np.add.reduceat(counts, starts)[:, None]
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        parts = np.repeat(shares, lengths, axis=0) * chances
        parts *= (counts / parts.sum(axis=1))[:, None]
        shares = np.add.reduceat(parts, starts, axis=0) / totals
    fit = np.log((np.repeat(shares, lengths, axis=0) * chances).sum(axis=1)) * counts
    return shares, np.add.reduceat(fit, starts)


def mixtures(languages: Languages, texts: pa.Array, penalty: float) -> np.ndarray:
    """The language proportions of every text, 0 for languages that aren't kept. Texts without letters have only 0.

    The sets tried for a text are its best single language, and the two, three and so on with the largest shares among all.
    Where not even all languages together pay for one penalty, the single one is best and no set is tried.
    """
    found = np.zeros((len(texts), len(languages.names)))
    rows, buckets, counts = sequence_counts(texts)
    if not len(rows) or not languages.names:
        return found
    chances = languages.chances[buckets]
    texts_with, starts = np.unique(rows, return_index=True)
    single = np.add.reduceat(np.log(chances) * counts[:, None], starts, axis=0)
    best = np.eye(len(languages.names))[single.argmax(axis=1)]
    gain = single.max(axis=1)
    shares, most = proportions(chances, counts, starts, np.ones_like(best))
    # Neighbouring sequences overlap, so their number overstates the evidence; the penalty grows with it.
    price = penalty * np.log1p(np.add.reduceat(counts, starts))
    order = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    open_ = np.flatnonzero(most - gain > price)
    lengths = np.diff(np.append(starts, len(rows)))
    for size in range(2, len(languages.names) + 1):
        if not len(open_):
            break
        at = np.isin(np.repeat(np.arange(len(starts)), lengths), open_)
        begins = np.cumsum(np.append(0, lengths[open_]))[:-1]
        tried, fit = proportions(chances[at], counts[at], begins, (order[open_] < size).astype(float))
        value = fit - (size - 1) * price[open_]
        better = value > gain[open_]
        best[open_[better]], gain[open_[better]] = tried[better], value[better]
        open_ = open_[most[open_] - size * price[open_] > gain[open_]]
    found[texts_with] = best
    return found


def add_languages(docs: DataFrame, languages: Languages, penalty: float = 5.0) -> DataFrame:
    """Add ``language`` (the one with the largest share), ``language_share`` and ``languages``, all that were kept with
    their shares, largest first.

    Whole texts are scored batch by batch, without a shuffle. NULL texts and those without a letter are ``und`` with share 0,
    as all texts are where no language was learned. Of equal shares the first language by name wins. Columns of the added names are replaced; others stay.
    """
    docs = without(docs, "language", "language_share", "languages")
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*shared.value.names, UNKNOWN]
        for batch in batches_of(batches, "text"):
            texts = batch.column("text")
            shares = mixtures(shared.value, texts, penalty)
            shares[~pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)] = 0
            top = shares.max(axis=1, initial=0)
            first = np.where(top > 0, shares.argmax(axis=1) if shares.shape[1] else 0, len(names) - 1)
            kept = [[(names[i], row[i]) for i in np.argsort(-row, kind="stable") if row[i] > 0] for row in shares]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([names[i] for i in first], pa.string()), pa.array(top), pa.array(kept, pa.map_(pa.string(), pa.float64()))],
                [*batch.schema.names, "language", "language_share", "languages"])

    return docs.mapInArrow(scored, schema_with(docs, "language string, language_share double, languages map<string, double>"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside fold 0 of 5."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = add_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("language_share").alias("score"), "languages")
