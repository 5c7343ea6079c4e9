"""Ranked lexical search: the best documents for each item of a query set, straight from the texts.

All terms of the items go into one Aho-Corasick automaton. Each term is guarded by a space on both sides, and every other
byte that isn't part of a term counts as a space, so only whole terms match. One scan of a text finds all
occurrences of all items' terms; no index of the documents is built. A first pass over the documents counts how many hold
each term, a second one scores them and keeps each task's best per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import group_count
from quarry.llm.words import IN_TERM, LOWER, batches_of, text_bytes

# Items are searched in groups of about so much text, which bounds the automaton that every executor gets.
GROUP_BYTES = 4 << 20
SPACE = 32
NO_ID = np.iinfo(np.int64).max


def guarded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case terms of all texts with a space around each, as bytes, and where each text begins."""
    data, offsets = text_bytes(texts)
    found = np.full(len(data) + len(texts) + 1, SPACE, np.uint8)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    found[np.arange(len(data)) + row + 1] = np.where(IN_TERM[data], LOWER[data], SPACE)
    return found, offsets + np.arange(len(texts) + 1)


class ItemTerms:
    """The automaton of all terms of some items, and which items each term belongs to."""

    def __init__(self, item_ids: list[int | None], texts: pa.Array):
        """Rows of one item id are one item with the terms of all of them."""
        numbers: dict[str, int] = {}
        of_item: dict[int | None, set[int]] = {}
        found, begins = guarded(texts)
        for item, begin, end in zip(item_ids, begins, begins[1:]):
            terms = found[begin:end].tobytes().decode("latin-1").split()
            of_item.setdefault(item, set()).update(numbers.setdefault(term, len(numbers)) for term in terms)
        self.items = [item for item, terms in of_item.items() if terms]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term, number in numbers.items():
            self.automaton.add_word(f" {term} ", number)
        self.automaton.make_automaton()
        self.size = len(numbers)
        # The terms of all items one after the other, and where each item's terms begin.
        self.terms = np.array([term for item in self.items for term in sorted(of_item[item])], np.int64)
        self.begins = np.cumsum([0, *(len(of_item[item]) for item in self.items)])[:-1]

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, term and count of every item term that a text holds, and each text's number of terms of any kind."""
        found, begins = guarded(texts)
        inside = found != SPACE
        starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        lengths = np.diff(np.searchsorted(starts, begins))
        hits = np.fromiter(self.automaton.iter(found.tobytes().decode("latin-1")), np.dtype((np.int64, 2))).reshape(-1, 2)
        rows = np.searchsorted(begins, hits[:, 0] - 1, "right") - 1
        pairs, counts = np.unique(rows * self.size + hits[:, 1], return_counts=True)
        return *np.divmod(pairs, self.size), counts, lengths


def term_statistics(docs: DataFrame, items) -> tuple[int, int, np.ndarray]:
    """How many documents have terms, how many terms they have, and how many documents hold each item term. ``items``
    is a broadcast :class:`ItemTerms`. Each task sends one number per term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = items.value.size
        totals = np.zeros(size + 2, np.int64)
        for batch in batches_of(batches, "text"):
            _, terms, _, lengths = items.value.occurrences(batch.column("text"))
            totals[:size] += np.bincount(terms, minlength=size)
            totals[size:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(totals)], ["term", "n"])

    counts = np.zeros(items.value.size + 2, np.int64)
    for term, n in docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def best_rows(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of each item's ``k`` highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores, items))
    first = np.searchsorted(items[order], items[order], "left")
    return order[np.arange(len(order)) - first < k]


def search_group(docs: DataFrame, items: ItemTerms, k: int) -> DataFrame:
    """The ``k`` best documents for each of the items, as far as they score above 0."""
    if not items.items:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    shared = docs.sparkSession.sparkContext.broadcast(items)
    with_terms, all_terms, holding = term_statistics(docs, shared)
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best = np.zeros((3, 0), np.int64)  # item, document, score
        least = np.ones(len(items.items), np.int64)  # what a document must reach
        for batch in batches_of(batches, "text"):
            rows, terms, counts, lengths = items.occurrences(batch.column("text"))
            norms = np.array([10 + 90 * n * with_terms // max(all_terms, 1) for n in lengths.tolist()], np.int64)
            parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norms[rows]))
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            ends = np.searchsorted(rows, np.arange(len(ids) + 1))
            found = [best]
            for row, (begin, end) in enumerate(zip(ends, ends[1:])):
                if begin < end:
                    of_term = np.zeros(items.size, np.int64)
                    of_term[terms[begin:end]] = parts[begin:end]
                    scores = np.add.reduceat(of_term[items.terms], items.begins)
                    hits = np.flatnonzero(scores >= least)
                    found.append(np.stack([hits, np.full(len(hits), ids[row]), scores[hits]]))
            best = np.concatenate(found, axis=1)
            best = best[:, best_rows(*best, k)]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == k)
            # Rows are ordered by item and falling score, so an item's last row has its least score.
            least[full] = best[2, np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([items.items[i] for i in best[0]], pa.int64()), pa.array(best[1], mask=best[1] == NO_ID), pa.array(best[2])],
            ["item_id", "doc_id", "score"])

    found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """For each item (``item_id``, ``text``), the ``k`` documents (``doc_id``, ``text``) with the highest scores: ``rank``
    from 1, equal scores by ascending id.

    Terms are runs of letters, digits and non-ASCII characters, in lower case as far as A-Z go. A rare term weighs more, a
    repeated one adds less each time, and long documents count a little less for the same number.

    NULL and empty texts have no terms, so such items and documents have no rows. Repeated documents each take a rank; those
    without an id come last among equals. Item rows that share an id are one item. Many items are searched in groups, with two
    passes over the documents for each.
    """
    groups = group_count(items, F.coalesce(F.octet_length("text"), F.lit(0)), group_bytes)
    part = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    results = []
    for group in range(groups):
        rows = items.where(part == group).select(F.col("item_id").cast("bigint"), "text").toArrow()
        results.append(search_group(docs, ItemTerms(rows["item_id"].to_pylist(), rows["text"].combine_chunks()), k))
    return reduce(DataFrame.unionByName, results)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
