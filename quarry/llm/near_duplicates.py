"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

Two fingerprints within ``max_bits`` differing bits differ by at most ``max_bits // 3`` in one
of three segments of the 64 bits. For each segment, a tree of vantage points splits all distinct
fingerprints by their Hamming distance from a vantage fingerprint into shards. A fingerprint lives in one
shard and also visits those shards that the triangle inequality cannot rule out: the ones whose
boundary lies within the segment's radius. Inside a shard the same splitting goes on until few
fingerprints are left to compare, now over all 64 bits, so the links found are exact and complete.
Short radii are what makes the pruning work: over the whole fingerprint nearly every ball crosses
every boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarry.llm.components import components
from quarry.llm.storage import schema_with, stored, without
from quarry.llm.words import batches_of, joined, shingle_spans, split_words

SEGMENTS = [np.uint64(0x00000000001FFFFF), np.uint64(0x000003FFFFE00000), np.uint64(0xFFFFFC0000000000)]
SHARD_SIZE = 16_384
MOST_SHARDS = 4096
BLOCK = 1 << 20


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """A bit of a fingerprint is set if it is set in over half the XXH64 hashes (seed 42) of
    the text's shingles, repeats included. Texts without words have fingerprint 0."""
    words = split_words(texts, lower=True)
    text, starts, ends = joined(words)
    at, first = shingle_spans(words.rows, shingle)
    last = np.minimum(at + shingle, np.repeat(words.rows[1:], np.diff(first))) - 1
    hashes = np.fromiter((xxh64_intdigest(text[a:b], 42) for a, b in zip(starts[at].tolist(), ends[last].tolist())),
                         np.uint64, len(at))
    counts = np.diff(first)
    full = np.flatnonzero(counts)
    prints = np.zeros((len(texts), 8), np.uint8)
    if len(full):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, first[full], axis=0, dtype=np.int32)
        prints[full] = np.packbits(ones * 2 > counts[full, None], axis=1)
    return prints.reshape(-1).view(">u8").astype(np.uint64)


def add_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Add ``fingerprint`` (bigint, the 64 bits) to each document, without a shuffle."""
    docs = without(docs, "fingerprint")

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches, "text"):
            prints = text_fingerprints(batch.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints)],
                                             [*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(printed, schema_with(docs, "fingerprint bigint"))


def split_point(members: np.ndarray, visitors: np.ndarray, segment: np.uint64,
                radius: int) -> tuple[np.uint64, int] | None:
    """A vantage fingerprint and the distance that splits the members with the least work left;
    None if no distance splits them. Members up to the distance go to the inner side."""
    best = None
    for vantage in members[:: max(1, len(members) // 3)][:3]:
        own = np.bincount(distances(members, vantage, segment), minlength=66).cumsum()
        other = np.bincount(distances(visitors, vantage, segment), minlength=66).cumsum()
        at = np.arange(65)
        inner = other[np.minimum(at + radius, 65)]
        outer = other[-1] - np.where(at >= radius, other[np.maximum(at - radius, 0)], 0)
        work = np.where((own[at] > 0) & (own[at] < own[-1]),
                        own[at] * inner + (own[-1] - own[at]) * outer, np.inf)
        cut = int(work.argmin())
        if work[cut] < np.inf and (best is None or work[cut] < best[0]):
            best = work[cut], vantage, cut
    return best and best[1:]


def distances(prints: np.ndarray, vantage: np.uint64, segment: np.uint64) -> np.ndarray:
    return np.bitwise_count((prints ^ vantage) & segment)


def build_tree(sample: np.ndarray, segment: np.uint64, radius: int, leaves: int):
    """Nested (vantage, distance, inner, outer); a leaf is None."""
    split = split_point(sample, sample, segment, radius) if leaves > 1 and len(sample) > 1 else None
    if split is None:
        return None
    inside = distances(sample, split[0], segment) <= split[1]
    return (*split, build_tree(sample[inside], segment, radius, leaves // 2),
            build_tree(sample[~inside], segment, radius, leaves - leaves // 2))


def shards_of(prints: np.ndarray, tree, segment: np.uint64, radius: int, home: np.ndarray,
              at: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each leaf reached: its number, the fingerprints there and whether they live there."""
    if not len(prints):
        return
    if tree is None:
        yield at, prints, home
        return
    vantage, cut, inner, outer = tree
    away = distances(prints, vantage, segment).astype(np.int16)
    for near, lives, branch, number in ((away <= cut + radius, away <= cut, inner, 2 * at),
                                        (away > cut - radius, away > cut, outer, 2 * at + 1)):
        yield from shards_of(prints[near], branch, segment, radius, (home & lives)[near], number)


def close_pairs(members: np.ndarray, visitors: np.ndarray, segment: np.uint64, radius: int,
                max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of pairs within ``max_bits``, one side from each array."""
    split = None
    if len(members) * len(visitors) > BLOCK and len(members) > 32:
        split = split_point(members, visitors, segment, radius)
    if split is None:
        step = max(1, BLOCK // max(len(members), 1))
        for i in range(0, len(visitors), step):
            part = visitors[i:i + step]
            a, b = np.nonzero(np.bitwise_count(members[:, None] ^ part[None, :]) <= max_bits)
            yield members[a], part[b]
        return
    vantage, cut = split
    own = distances(members, vantage, segment)
    other = distances(visitors, vantage, segment).astype(np.int16)
    yield from close_pairs(members[own <= cut], visitors[other <= cut + radius], segment, radius, max_bits)
    yield from close_pairs(members[own > cut], visitors[other > cut - radius], segment, radius, max_bits)


def spanning_links(nodes: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Join the pairs' nodes (``nodes`` is sorted) into groups; each node that is not the
    smallest of its group, with the smallest."""
    root = np.arange(len(nodes))
    for a, b in pairs:
        a, b = np.searchsorted(nodes, a), np.searchsorted(nodes, b)
        while True:
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            apart = high != low
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def fingerprint_links(prints: DataFrame, max_bits: int = 4, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links a > b that join all fingerprints within ``max_bits`` of each other, directly or
    over others; at most one per fingerprint and shard. ``prints`` has distinct fingerprints.

    The trees come from a sample of bounded size; it decides only how evenly shards fill. A shard with many more members
    than planned, such as a large family of near copies, is cut into blocks of members. Each block is a task of its own, and
    all of the shard's fingerprints visit it.
    """
    radius = max_bits // len(SEGMENTS)
    leaves = min(MOST_SHARDS, max(1, -(-prints.count() // shard_size)))
    sample = prints.orderBy(F.xxhash64("fingerprint", F.lit(7))).limit(16 * min(leaves, 1024)).toPandas()
    sample = sample["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
    trees = [build_tree(sample, segment, radius, leaves) for segment in SEGMENTS]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            for i, (segment, tree) in enumerate(zip(SEGMENTS, trees)):
                for leaf, there, home in shards_of(found, tree, segment, radius, np.ones(len(found), bool)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(there), i << 32 | leaf)), pa.array(home), pa.array(there.view(np.int64))],
                        ["shard", "home", "fingerprint"])

    def link(shard: pa.Table) -> pa.Table:
        segment = SEGMENTS[shard["shard"][0].as_py() >> 32]
        found = shard["fingerprint"].to_numpy().view(np.uint64)
        members = found[shard["home"].to_numpy()]
        a, b = spanning_links(np.sort(found), close_pairs(members, found, segment, radius, max_bits))
        a, b = a.view(np.int64), b.view(np.int64)
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    routed = stored(prints.mapInArrow(route, "shard bigint, home boolean, fingerprint bigint"), "shards")
    full = stored(routed.where("home").groupBy("shard").count().where(F.col("count") > 2 * shard_size)
                  .select("shard", F.ceil(F.col("count") / shard_size).alias("blocks")), "full-shards")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks) == F.col("block")
    return (routed.join(full, "shard", "left").withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
            .select("shard", "block", (F.col("home") & own).alias("home"), "fingerprint")
            .groupBy("shard", "block").applyInArrow(link, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document: the smallest id
    reachable over fingerprints that differ by at most ``max_bits`` bits.

    Exact copies share a fingerprint and count once in the search. Texts without words (NULL
    and empty ones too) share fingerprint 0 and link like any other. A group whose ids are
    all NULL has a NULL component.
    """
    prints = stored(add_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"),
                    "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = components(fingerprint_links(classes.select("fingerprint"), max_bits))
    classes = (classes.join(roots, classes["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")))
    least = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(classes.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
