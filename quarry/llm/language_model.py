"""Scores of documents under a word-pair language model with deleted interpolation.

The probability of a token after another mixes three estimates: how often the pair occurred among
the first token's uses, how often the token occurred at all, and a uniform one. The mixture weights
depend on how often the first token was seen, in buckets of doubling size. They are learned by
expectation-maximisation on deleted counts: each training document is predicted from the counts of all others.

Counts cover all training documents. Texts are handled in chunks of bounded size: a chunk sends the
hash and count of each distinct token and pair to the hash's bucket, which adds up all chunks' counts and
returns the totals. No task and no machine ever holds the whole model. Within a chunk and a bucket, work that takes
many numbers for each token is done in small pieces, so that a task needs little more memory than its data.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import fold
from quarry.llm.storage import group_count, shuffles_removed, stored
from quarry.llm.words import batches_of, mix, split_words, word_hashes

CHUNK_BYTES = 8 << 20
PIECE_BYTES = 1 << 19
PIECE_HASHES = 1 << 17
END = np.uint64(1)
BUCKETS = 64


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all first bytes before all second bytes and so on, which compresses well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all rows of a packed column, one row's after the other's."""
    numbers = np.empty(sum(len(row.as_buffer()) for row in column) // 8, kind)
    at = 0
    for row in column:
        data = np.frombuffer(row.as_buffer(), np.uint8).reshape(8, -1)
        numbers[at:at + data.shape[1]].view(np.uint8).reshape(-1, 8)[:] = data.T
        at += data.shape[1]
    return numbers


class Tokens(NamedTuple):
    """Tokens of several texts, one end token after each text. ``values[k]`` are the sorted distinct
    tokens (k = 0) and pairs (k = 1), ``places[k]`` each token's place there."""

    first: np.ndarray
    values: list[np.ndarray]
    places: list[np.ndarray]


def tokens_of(texts: pa.Array) -> Tokens:
    words = split_words(texts, lower=True)
    first = words.rows + np.arange(len(texts) + 1)
    tokens = np.full(first[-1], END)
    inside = np.ones(len(tokens), bool)
    inside[first[1:] - 1] = False
    tokens[inside] = word_hashes(words)
    # A text's first token follows an end token.
    before = np.concatenate([[END], tokens[:-1]])
    found = [np.unique(grams, return_inverse=True) for grams in (tokens, mix(before * np.uint64(5) + tokens))]
    return Tokens(first, [values for values, _ in found], [places.astype(np.int32) for _, places in found])


class Piece(NamedTuple):
    """A part of a chunk's documents, the tokens of their texts, and where in the chunk's distinct tokens
    (k = 0) and pairs (k = 1) the piece's own are."""

    docs: pa.RecordBatch
    tokens: Tokens
    at: list[np.ndarray]


def distinct(arrays: list[np.ndarray]) -> np.ndarray:
    """The sorted distinct numbers of all arrays; sorting takes a small part of the time of np.unique's hash table."""
    numbers = np.sort(np.concatenate(arrays))
    return numbers[np.concatenate([[True], numbers[1:] != numbers[:-1]])]


def pieces_of(chunk: pa.Table) -> tuple[list[Piece], list[np.ndarray]]:
    """A chunk in pieces of about ``PIECE_BYTES`` of text, and its sorted distinct tokens and pairs."""
    parts = [(docs, tokens_of(docs["text"])) for docs in batches_of(chunk.to_batches(), "text", PIECE_BYTES)]
    values = [distinct([tokens.values[k] for _, tokens in parts]) for k in (0, 1)]
    return [Piece(docs, tokens, [np.searchsorted(every, own).astype(np.int32) for every, own in zip(values, tokens.values)])
            for docs, tokens in parts], values


def training_counts(chunk: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """A chunk's sorted distinct tokens and pairs, and how often each occurs in its training documents."""
    pieces, values = pieces_of(chunk)
    counts = [np.zeros(len(x), np.int64) for x in values]
    for docs, tokens, at in pieces:
        training = np.repeat(~docs["held_out"].to_numpy(zero_copy_only=False), np.diff(tokens.first))
        for total, place, places in zip(counts, at, tokens.places):
            total[place] += np.bincount(places[training], minlength=len(place))
    return values, counts


def summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int, int]:
    """For each hash the sum of all its counts; how many hashes have a sum above 0; the sum of all counts."""
    totals, types = np.empty_like(counts), 0
    parts = np.uint64(len(hashes) // PIECE_HASHES + 1)
    part = hashes % parts
    for k in range(int(parts)):
        at = np.flatnonzero(part == k)
        values, place = np.unique(hashes[at], return_inverse=True)
        total = np.zeros(len(values), np.int64)
        np.add.at(total, place, counts[at])
        totals[at] = total[place]
        types += int((total > 0).sum())
    return totals, types, int(counts.sum())


class Counts(NamedTuple):
    """Training counts for each token: its own, the pair's and the preceding token's."""

    token: np.ndarray
    pair: np.ndarray
    context: np.ndarray


def counts_of(piece: Piece, totals: list[np.ndarray]) -> Counts:
    token, pair = (total[at][places] for total, at, places in zip(totals, piece.at, piece.tokens.places))
    return Counts(token, pair, np.concatenate([token[-1:], token[:-1]]))


def returned(replies: pa.Table) -> list[np.ndarray]:
    """The totals of a chunk's distinct tokens and pairs, in their order."""
    replies = replies.sort_by([("kind", "ascending"), ("bucket", "ascending")])
    return [unpacked(replies.filter(pc.equal(replies["kind"], kind))["totals"], np.int64) for kind in (0, 1)]


def deleted_cells(piece: Piece, totals: list[np.ndarray], all_tokens: int) -> np.ndarray:
    """For each token of the training texts: context bucket and, to a quarter of a power of two, both
    estimates from the counts of all other texts, as one number."""
    tokens = piece.tokens
    lengths = np.diff(tokens.first)
    row = np.repeat(np.arange(len(lengths)), lengths)
    own = []
    for values, places in zip(tokens.values, tokens.places):
        _, place, counts = np.unique(row * len(values) + places, return_inverse=True, return_counts=True)
        own.append(counts[place])
    counts = counts_of(piece, totals)
    before = np.concatenate([own[0][-1:], own[0][:-1]])
    before[tokens.first[:-1]] = 1  # the end token before a text's first token: its own use of that context
    use = np.repeat(~piece.docs["held_out"].to_numpy(zero_copy_only=False), lengths)
    token, pair = (counts.token - own[0])[use], (counts.pair - own[1])[use]
    context = np.maximum(counts.context - before, 0)[use]
    rest = np.maximum(all_tokens - lengths, 1)[row[use]]
    return context_bucket(context) << 32 | _level(pair, context) << 16 | _level(token, rest)


def context_bucket(context: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(context + 1)).astype(np.int64)


def _level(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """0 for none, else 1000 plus four times the binary logarithm of part / whole."""
    share = np.maximum(part, 1) / np.maximum(whole, 1)
    return np.where((part > 0) & (whole > 0), 1000 + np.rint(4 * np.log2(share)), 0).astype(np.int64)


def mixture_weights(cells: np.ndarray, counts: np.ndarray, types: int, rounds: int = 40) -> np.ndarray:
    """Weights of the pair, token and uniform estimates for each context bucket, by
    expectation-maximisation. One imagined token per estimate keeps every weight above 0."""
    bucket = cells >> 32
    levels = np.stack([cells >> 16 & 0xFFFF, cells & 0xFFFF], axis=1)
    chances = np.concatenate([np.where(levels > 0, 2.0 ** ((levels - 1000) / 4), 0.0),
                              np.full((len(cells), 1), 1 / (types + 1))], axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        shares = weights[bucket] * chances
        shares *= (counts / shares.sum(axis=1))[:, None]
        weights = np.stack([np.bincount(bucket, part, BUCKETS) for part in shares.T], axis=1) + 1.0
        weights /= weights.sum(axis=1, keepdims=True)
    weights[0] = 0, *(weights[0, 1:] / weights[0, 1:].sum())  # an unseen context has no pairs
    return weights


def score_documents(docs: DataFrame, held_out: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score the whole text of every document: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score and score, both log10 probabilities.

    ``held_out`` names the boolean column that keeps a document out of training. ``base_score``
    uses token counts alone, each raised by 0.1. NULL and empty texts have one token, the end. Without training
    documents all counts are 0 and scores come from the uniform estimate.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    chunks = group_count(docs, size, chunk_bytes)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"))
    buckets = chunks
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def send(chunk: pa.Table) -> pa.Table:
        rows = []
        for kind, (values, counts) in enumerate(zip(*training_counts(chunk))):
            cuts = [0, *np.searchsorted(values, edges).tolist(), len(values)]
            rows += [(kind, bucket, packed(values[a:b]), packed(counts[a:b]))
                     for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        kinds, places, values, counts = zip(*rows)
        return pa.table({"kind": pa.array(kinds, pa.int32()), "bucket": pa.array(places, pa.int64()),
                         "chunk": pa.array([chunk["chunk"][0].as_py()] * len(rows), pa.int64()),
                         "hashes": pa.array(values, pa.binary()), "counts": pa.array(counts, pa.binary())})

    def add_up(bucket: pa.Table) -> pa.Table:
        totals, all_types, all_counts = summed(unpacked(bucket["hashes"], np.uint64), unpacked(bucket["counts"], np.int64))
        ends = np.cumsum(pc.binary_length(bucket["hashes"]).to_numpy().astype(np.int64) // 8)
        types, tokens = np.zeros((2, len(ends)), np.int64)
        types[0], tokens[0] = all_types, all_counts
        return pa.table({"chunk": bucket["chunk"], "kind": bucket["kind"], "bucket": bucket["bucket"],
                         "totals": pa.array(map(packed, np.split(totals, ends[:-1])), pa.binary()),
                         "types": types, "tokens": tokens})

    replies = stored(
        docs.groupBy("chunk").applyInArrow(send, "kind int, bucket bigint, chunk bigint, hashes binary, counts binary")
        .groupBy("kind", "bucket").applyInArrow(
            add_up, "chunk bigint, kind int, bucket bigint, totals binary, types bigint, tokens bigint"), "token-counts")
    known = replies.where("kind = 0").agg(F.sum("types"), F.sum("tokens")).first()
    types, all_tokens = known[0] or 0, known[1] or 0
    both = docs.groupBy("chunk").cogroup(replies.select("chunk", "kind", "bucket", "totals").groupBy("chunk"))

    def learn(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        all_counts = returned(totals)
        found = [np.unique(deleted_cells(piece, all_counts, all_tokens), return_counts=True) for piece in pieces_of(chunk)[0]]
        cells, place = np.unique(np.concatenate([cells for cells, _ in found]), return_inverse=True)
        counts = np.zeros(len(cells), np.int64)
        np.add.at(counts, place, np.concatenate([n for _, n in found]))
        return pa.table({"cell": cells, "n": counts})

    with shuffles_removed(docs.sparkSession):
        cells = both.applyInArrow(learn, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = mixture_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64), types)

    def score(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        all_counts = returned(totals)
        return pa.concat_tables(scored(piece, counts_of(piece, all_counts)) for piece in pieces_of(chunk)[0])

    def scored(piece: Piece, counts: Counts) -> pa.Table:
        mixed = weights[context_bucket(counts.context)]
        chance = (mixed[:, 0] * counts.pair / np.maximum(counts.context, 1)
                  + mixed[:, 1] * counts.token / max(all_tokens, 1) + mixed[:, 2] / (types + 1))
        base = np.log10((counts.token + 0.1) / (all_tokens + 0.1 * (types + 1)))
        docs, first = piece.docs, piece.tokens.first
        return pa.table({
            "doc_id": docs["doc_id"].cast(pa.int64()), "held_out": docs["held_out"], "n_tokens": np.diff(first),
            "n_known": np.add.reduceat((counts.token > 0).astype(np.int64), first[:-1]),
            "train_tokens": np.full(len(first) - 1, all_tokens, np.int64),
            "base_score": np.add.reduceat(base, first[:-1]), "score": np.add.reduceat(np.log10(chance), first[:-1])})

    return both.applyInArrow(score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                    "train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of those outside fold 0 of 10."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_documents(docs.select("doc_id", "text", (fold(F.col("doc_id"), 10) == 0).alias("held_out")), "held_out")
