"""Toxicity of documents from their nearest labelled examples.

Every text becomes a TF-IDF vector over the terms that lean to toxic examples: words of letters
and digits in lower case, and their first four bytes, which catch compounds of one stem. The
examples' vectors lie in an inverted index cut into blocks of examples, with the largest
weight that each term has in a block. A text's best possible cosine with a block follows from those
maxima, so blocks that cannot hold one of its nearest examples are skipped, and the cosines
found are exact. The score is the share of toxic examples among the nearest, weighted by
cosine.

Most texts have none of these terms. They are compared with whole examples instead, over all words, and only examples that a
text nearly repeats have a vote. So a copy of a toxic example is found whatever words it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import fold, labelled_sample
from quarry.llm.storage import schema_with, without
from quarry.llm.words import IN_TERM, batches_of, mix, split_words, word_hashes

MAX_EXAMPLES = 10_000
BLOCK = 64
PRIOR = 0.1  # votes for the usual label that near repeats have to outweigh
NEAR = 0.5  # cosine over all words from which on a text repeats another in part


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit term of each word and each word start of every text."""
    words = split_words(texts, lower=True, in_word=IN_TERM)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    long = words.ends - words.starts > 4
    start = np.zeros(int(long.sum()), np.uint64)
    for j in range(4):
        start |= words.data[words.starts[long] + j].astype(np.uint64) << np.uint64(8 * j)
    return np.concatenate([rows, rows[long]]), np.concatenate([word_hashes(words), mix(start)])


class WholeTexts:
    """The toxic examples by all their words, and those clean ones that are like a toxic one."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        """``toxic``: the share of toxic labels among the copies of each text."""
        self.known = np.zeros(0, np.uint64)
        first = np.flatnonzero(toxic > 0)
        self._index(texts, first)
        alike = [first]
        for start, part in _slices(texts):
            clean = np.flatnonzero(toxic[start:start + len(part)] == 0)
            alike.append(start + clean[np.unique(self.near(part.take(pa.array(clean)))[0])])
        self._index(texts, np.concatenate(alike))

    def _index(self, texts: pa.Array, chosen: np.ndarray) -> None:
        self.examples = chosen
        chosen_texts = texts.take(pa.array(chosen))
        if not len(self.known):
            found = [np.zeros(0, np.uint64), *(self._vectors(part)[1] for _, part in _slices(chosen_texts))]
            self.known, holding = np.unique(np.concatenate(found), return_counts=True)
            # Unknown words come last, and weigh as much as the rarest.
            self.idf = np.log((1 + len(chosen)) / (1 + np.append(holding, 0))) + 1
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start, part in _slices(chosen_texts):
            rows, words, weights = self._vectors(part)
            at = self._places(words)
            parts.append((rows[at < len(self.known)] + start, at[at < len(self.known)], weights[at < len(self.known)]))
        rows, at, weights = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(at, kind="stable")
        self.rows, self.weights = rows[order].astype(np.int32), weights[order].astype(np.float32)
        self.starts = np.searchsorted(at[order], np.arange(len(self.known) + 1))
        self.most = np.zeros(len(self.known))
        np.maximum.at(self.most, at, weights)

    def _places(self, words: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, words)
        return np.where(np.append(self.known, 0)[at] == words, at, len(self.known)) if len(self.known) else np.zeros(len(words), np.int64)

    def _vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, hash and TF-IDF weight of each text's distinct words; every row's vector has length 1."""
        words = split_words(texts, lower=True, in_word=IN_TERM)
        rows, hashes = np.repeat(np.arange(len(texts)), np.diff(words.rows)), word_hashes(words)
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.flatnonzero(np.r_[np.ones(min(len(rows), 1), bool), (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])])
        counts = np.diff(new, append=len(rows))
        rows, hashes = rows[new], hashes[new]
        weights = 1 + np.log(counts)
        if len(self.known):
            weights *= self.idf[self._places(hashes)]
        return rows, hashes, weights / np.sqrt(np.bincount(rows, weights ** 2))[rows]

    def near(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, example and cosine of all pairs with a cosine of at least ``NEAR``.

        A text's most common words are left out at first, as far as they can't reach half of ``NEAR`` together. The other
        words, with short lists of examples, rule out nearly all pairs.
        """
        rows, words, weights = self._vectors(texts)
        at = self._places(words)
        rows, at, weights = rows[at < len(self.known)], at[at < len(self.known)], weights[at < len(self.known)]
        lengths = np.diff(self.starts)[at]
        order = np.lexsort((-lengths, rows))
        rows, at, weights, lengths = rows[order], at[order], weights[order], lengths[order]
        bounds = np.cumsum(weights * self.most[at])
        begins = np.searchsorted(rows, np.arange(len(texts)))
        bounds -= np.append(0, bounds)[begins][rows]
        late = bounds < NEAR / 2
        left_out = np.bincount(rows[late], weights[late] * self.most[at[late]], len(texts))

        def products(chosen: np.ndarray) -> np.ndarray:
            n = lengths[chosen]
            place = np.arange(n.sum()) + np.repeat(self.starts[at[chosen]] - (np.cumsum(n) - n), n)
            pair = np.repeat(rows[chosen], n) * len(self.examples) + self.rows[place]
            return np.bincount(pair, np.repeat(weights[chosen], n) * self.weights[place], len(texts) * len(self.examples))

        cosines = products(~late)
        open_ = np.unique(np.flatnonzero(cosines.reshape(len(texts), -1).max(axis=1, initial=0) + left_out >= NEAR))
        cosines += products(late & np.isin(rows, open_))
        found = np.flatnonzero(cosines >= NEAR)
        return found // max(len(self.examples), 1), found % max(len(self.examples), 1), np.minimum(cosines[found], 1)


class ExampleIndex:
    """Labelled examples by term, in blocks with each term's largest weight."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, ids: np.ndarray,
                 evidence: float = 20.0):
        """``evidence``: the least log-likelihood ratio between a term and the toxic label
        for the term to be indexed. Repeated texts count once."""
        _, keep, copy_of, copies = np.unique(np.array([hash(x) for x in texts.to_pylist()], np.int64),
                                             return_index=True, return_inverse=True, return_counts=True)
        self.toxic = (np.bincount(copy_of, labels, len(keep)) / copies)[np.argsort(keep)]
        keep.sort()
        texts, self.labels, self.ids = texts.take(pa.array(keep)), labels[keep], ids[keep]
        self.whole = WholeTexts(texts, self.toxic)
        self.terms = np.unique(np.concatenate(
            [np.zeros(0, np.uint64), *(np.unique(text_terms(part)[1]) for _, part in _slices(
                texts.filter(pa.array(self.labels == 1))))]))
        found = [np.zeros((2, 0), np.int64)]
        for first, part in _slices(texts):
            rows, at = self._known(*text_terms(part))
            pairs, counts = np.unique((rows + first) * len(self.terms) + at, return_counts=True)
            found.append(np.stack([pairs, counts]))
        pairs, counts = np.concatenate(found, axis=1)
        rows, at = np.divmod(pairs, max(len(self.terms), 1))
        with_label = [np.bincount(at[self.labels[rows] == label], minlength=len(self.terms)) for label in (0, 1)]
        leaning = _toxic_evidence(*with_label, *np.bincount(self.labels, minlength=2)) >= evidence
        self.idf = np.log((1 + len(keep)) / (1 + np.sum(with_label, axis=0)[leaning])) + 1
        self.terms = self.terms[leaning]
        chosen = leaning[at]
        rows, at = rows[chosen], (np.cumsum(leaning) - 1)[at[chosen]]
        weights = self._unit(rows, at, counts[chosen])
        self.blocks = -(-len(keep) // BLOCK)
        order = np.lexsort((at, rows // BLOCK))
        self.rows, self.at, self.weights = rows[order], at[order], weights[order]
        self.starts = np.searchsorted(self.rows // BLOCK, np.arange(self.blocks + 1))
        self.most = np.zeros((len(self.terms), self.blocks))
        np.maximum.at(self.most, (self.at, self.rows // BLOCK), self.weights)
        bare = np.bincount(rows, minlength=len(keep)) == 0
        self.bare_rate = float(self.labels[bare].mean()) if bare.any() else 0.0

    def _known(self, rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and place of the occurrences of indexed terms."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        return rows[known], at[known]

    def _unit(self, rows: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights, scaled so that each row's vector has length 1."""
        weights = (1 + np.log(counts)) * self.idf[at]
        return weights / np.sqrt(np.bincount(rows, weights ** 2))[rows]

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosines above 0; of equal ones the first."""
        bounds = weights @ self.most[at]
        query = np.zeros(len(self.terms))
        query[at] = weights
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            least = cosines[-1] if len(cosines) == k else 0.0
            if bounds[block] <= 0 or bounds[block] < least - 1e-9:
                break
            span = slice(self.starts[block], self.starts[block + 1])
            found = np.bincount(self.rows[span] - block * BLOCK,
                                query[self.at[span]] * self.weights[span], BLOCK)
            hits = np.flatnonzero(found)
            best = np.concatenate([best, hits + block * BLOCK])
            cosines = np.concatenate([cosines, found[hits]])
            order = np.lexsort((best, -cosines.round(9)))[:k]
            best, cosines = best[order], cosines[order]
        return best, cosines

    def score(self, texts: pa.Array, k: int) -> tuple[np.ndarray, list[list[int]]]:
        """Score and nearest example ids of each text. A text without indexed terms has the toxic share of such examples as
        its score, unless it nearly repeats examples: the nearer these are, the more their labels count."""
        scores, evidence = np.full(len(texts), self.bare_rate), [[] for _ in range(len(texts))]
        rows, at = self._known(*text_terms(texts))
        pairs, counts = np.unique(rows * max(len(self.terms), 1) + at, return_counts=True)
        rows, at = np.divmod(pairs, max(len(self.terms), 1))
        weights = self._unit(rows, at, counts)
        texts_with, first = np.unique(rows, return_index=True)
        for row, start, stop in zip(texts_with, first, [*first[1:], len(rows)]):
            best, cosines = self.nearest(at[start:stop], weights[start:stop], k)
            scores[row] = cosines @ self.labels[best] / cosines.sum()
            evidence[row] = self.ids[best].tolist()
        bare = np.setdiff1d(np.arange(len(texts)), texts_with)
        rows, examples, cosines = self.whole.near(texts.take(pa.array(bare)))
        examples = self.whole.examples[examples]
        votes = cosines ** 8
        total = np.bincount(rows, votes, len(bare))
        scores[bare] = (np.bincount(rows, votes * self.toxic[examples], len(bare)) + PRIOR * self.bare_rate) / (total + PRIOR)
        for at in np.lexsort((examples, -cosines)):
            if len(evidence[bare[rows[at]]]) < k:
                evidence[bare[rows[at]]].append(int(self.ids[examples[at]]))
        return scores, evidence


def _slices(texts: pa.Array, size: int = 256) -> Iterator[tuple[int, pa.Array]]:
    for first in range(0, len(texts), size):
        yield first, texts.slice(first, size)


def _toxic_evidence(clean: np.ndarray, toxic: np.ndarray, all_clean: int, all_toxic: int) -> np.ndarray:
    """Twice the log-likelihood ratio between each term's label counts and the overall ones;
    0 for terms that are no more frequent in toxic texts."""
    share = all_toxic / max(all_clean + all_toxic, 1)
    total = clean + toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(seen > 0, seen * np.log(seen / (total * rate)), 0.0)
                 for seen, rate in ((clean, 1 - share), (toxic, share))]
    return np.where(toxic > total * share, 2 * np.sum(parts, axis=0), 0.0)


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index a bounded sample of the documents with a ``toxic`` label, fold 0 of 5 left out."""
    found = labelled_sample(docs, labels, "toxic", max_examples)
    return ExampleIndex(found["text"].combine_chunks(), found["label"].to_numpy().astype(np.int64),
                        found["doc_id"].to_numpy())


def score_toxicity(docs: DataFrame, index: ExampleIndex, neighbours: int = 10) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxicity_evidence`` (ids of the nearest examples).

    Works batch by batch without a shuffle. NULL and empty texts count as texts without
    terms; repeated rows get equal scores; columns of the added names are replaced; other
    columns stay.
    """
    docs = without(docs, "toxicity", "toxicity_evidence")
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches, "text"):
            scores, evidence = shared.value.score(batch.column("text"), neighbours)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                [*batch.schema.names, "toxicity", "toxicity_evidence"])

    return docs.mapInArrow(scored, schema_with(docs, "toxicity double, toxicity_evidence array<bigint>"))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0 of 5."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    index = fit_examples(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, index).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"), "toxicity_evidence")
