"""Removal of passages that already occur in an earlier document.

A window is ``WINDOW`` consecutive words of one document. Equal windows must meet to be found, and
they do through their minimiser: the smallest hash of any few words in a row inside the window.
Consecutive windows mostly share it, so they travel to its bucket as one packed string instead
of one string each. In the bucket the strings are unpacked into windows, sorted, and every window
gets the smallest document id it occurs under.

Documents are handled in chunks of bounded size. A chunk sends each string once, however many of
its documents hold it, and gets back which windows belong to a smaller id. So a passage that
every document shares costs its bucket one string per chunk. Word runs that a sample finds in many documents rank
last as minimisers: the texts around a common line then go to buckets of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import carrying, group_count, schema_with, stored
from quarry.llm.words import Words, batches_of, joined, shingle_hashes, split_words, word_hashes

WINDOW = 50
RUN = 5
CHUNK_BYTES = 8 << 20
SAMPLE = 4096
NO_ID = np.iinfo(np.int64).max


def in_chunks(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Add ``chunk``, a hash of the row that makes chunks of about ``chunk_bytes``, and say how many."""
    chunks = group_count(docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 64, chunk_bytes)
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))), chunks


def common_runs(docs: DataFrame, share: float = 0.01) -> np.ndarray:
    """Hashes of the word runs found in at least ``share`` of about ``SAMPLE`` documents, sorted.

    They only steer which bucket a window goes to; any sample gives the same result."""
    every = max(1, docs.count() // SAMPLE)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(every)) == 0).select("text")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches, "text"):
            words = split_words(batch.column("text"))
            hashes, first = shingle_hashes(word_hashes(words), words.rows, RUN)
            found = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], ["run"])

    least = max(8, int(share * SAMPLE))
    found = chosen.mapInArrow(runs, "run bigint").groupBy("run").count().where(F.col("count") >= least)
    return np.sort(np.array([row["run"] for row in found.collect()], np.int64).view(np.uint64))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    least, done = values, 1
    while 2 * done <= width:
        least = np.minimum(least[:-done], least[done:])
        done *= 2
    return np.minimum(least[:len(values) - width + 1], least[width - done:]) if done < width else least


class Packed:
    """The windows of several texts, packed: string i holds the windows that start at the words
    ``first[i]`` to ``first[i] + windows[i] - 1`` of text ``row[i]``, all with minimiser ``key[i]``."""

    def __init__(self, texts: pa.Array, common: np.ndarray):
        self.words: Words = split_words(texts)
        text, starts, ends = joined(self.words)
        rows, hashes = self.words.rows, word_hashes(self.words)
        windows = np.maximum(np.diff(rows) - WINDOW + 1, 0)
        self.strings: list[bytes] = []
        self.first = self.windows = self.row = np.zeros(0, np.int64)
        self.key = np.zeros(0, np.uint64)
        if not windows.any():
            return
        # Rows are taken as one text here; only windows inside a row are used below.
        runs = shingle_hashes(hashes, np.array([0, len(hashes)]), RUN)[0]
        rank = runs >> np.uint64(1)
        if len(common):
            at = np.minimum(np.searchsorted(common, runs), len(common) - 1)
            rank |= (common[at] == runs).astype(np.uint64) << np.uint64(63)
        least = sliding_least(rank, WINDOW - RUN + 1)
        before = np.cumsum(windows) - windows
        start = np.arange(windows.sum()) + np.repeat(rows[:-1] - before, windows)
        key = least[start]
        new = np.ones(len(start), bool)
        new[1:] = (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)
        at = np.flatnonzero(new)
        self.first, self.key = start[at], key[at]
        self.windows = np.diff(at, append=len(start))
        self.row = np.searchsorted(rows, self.first, "right") - 1
        last = self.first + self.windows + WINDOW - 2
        self.strings = [text[a:b] for a, b in zip(starts[self.first].tolist(), ends[last].tolist())]

    def numbered(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number equal strings alike, in the order of their text; for each number the place of
        one occurrence and the smallest document id."""
        numbers = {string: i for i, string in enumerate(sorted(set(self.strings)))}
        number = np.fromiter((numbers[string] for string in self.strings), np.int64, len(self.strings))
        place, least = np.zeros(len(numbers), np.int64), np.full(len(numbers), NO_ID)
        place[number] = np.arange(len(number))
        np.minimum.at(least, number, ids[self.row])
        return number, place, least


def document_ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(NO_ID).to_numpy().astype(np.int64)


def words_of_lines(text: bytes) -> Words:
    """The words of lines that have one space between words and a line feed at the end."""
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    rows = np.concatenate([[0], np.flatnonzero(data[ends] == 10) + 1])
    return Words(data, np.concatenate([[0], ends[:-1] + 1]), ends, rows, data)


def earlier_windows(text: bytes, ids: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Runs of windows that occur under a smaller id: (string, first window, windows, that id).

    ``text`` holds one string per line, in ascending order of ``ids``. Windows are sorted by a hash;
    the words of every run found are then compared, and should two different windows ever share a
    hash, all are hashed anew.
    """
    words = words_of_lines(text)
    windows = np.diff(words.rows) - WINDOW + 1
    before = np.cumsum(windows) - windows
    start = np.arange(windows.sum()) + np.repeat(words.rows[:-1] - before, windows)
    string = np.repeat(np.arange(len(ids)), windows)
    for seed in range(1, 100):
        # A window's hash from sums of the words' hashes, each times a power of an odd number.
        base = np.uint64(0x9E3779B97F4A7C15 + 2 * seed)
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words.starts), base)]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(word_hashes(words, seed) * powers[:-1][::-1])])
        hashes = (sums[start + WINDOW] - sums[start]) * powers[start]
        order = np.argsort(hashes)
        hashes = hashes[order]
        leads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        # Strings ascend by id, so the first of equal windows has the smallest one.
        owner = np.empty(len(order), np.int64)
        owner[order] = np.repeat(np.minimum.reduceat(order, leads), np.diff(leads, append=len(order)))
        late = np.flatnonzero(ids[string[owner]] < ids[string])
        if not len(late):
            return
        new = np.ones(len(late), bool)
        new[1:] = ((late[1:] != late[:-1] + 1) | (owner[late][1:] != owner[late][:-1] + 1)
                   | (string[late][1:] != string[late][:-1])
                   | (string[owner[late]][1:] != string[owner[late]][:-1]))
        at = np.flatnonzero(new)
        length = np.diff(at, append=len(late))
        here, there = start[late[at]], start[owner[late[at]]]
        spans = [(words.starts[w].tolist(), words.ends[w + length + WINDOW - 2].tolist()) for w in (here, there)]
        if all(text[a:b] == text[c:d] for a, b, c, d in zip(*spans[0], *spans[1])):
            strings = string[late[at]]
            yield from zip(strings.tolist(), (here - words.rows[strings]).tolist(), length.tolist(),
                           ids[string[owner[late[at]]]].tolist())
            return


@carrying("doc_id", "text")
def without_repeats(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut every word out of ``text`` that a window covers whose words also occur, as a window, in a
    document with a smaller ``doc_id``. Adds ``n_words`` (before) and ``n_removed``.

    Windows are judged on the input, so a chain of copies keeps its first one. What is left keeps its spacing,
    up to the space behind a removed passage. NULL texts become empty; rows with a NULL id count as the
    last ones and never as earlier ones; rows with equal ids leave each other alone. Columns of
    the added names are replaced.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_runs(docs))
    docs, chunks = in_chunks(docs, chunk_bytes)
    buckets = 3 * chunks  # packed strings hold about three times the words of the texts

    def send(chunk: pa.Table) -> pa.Table:
        packed = Packed(chunk["text"].combine_chunks(), common.value)
        _, place, least = packed.numbered(document_ids(chunk))
        bucket = (packed.key[place] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        parts = [order[a:b] for a, b in zip(cuts, [*cuts[1:], len(order)])]
        compress = zstandard.ZstdCompressor(level=3).compress
        return pa.table({
            "bucket": pa.array([int(bucket[part[0]]) for part in parts], pa.int64()),
            "chunk": pa.array([chunk["chunk"][0].as_py()] * len(parts), pa.int64()),
            "numbers": pa.array([part.tolist() for part in parts], pa.list_(pa.int64())),
            "ids": pa.array([least[part].tolist() for part in parts], pa.list_(pa.int64())),
            "strings": pa.array([compress(b"".join(packed.strings[place[i]] + b"\n" for i in part.tolist()))
                                 for part in parts], pa.binary())})

    def judge(bucket: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        lines = [line for strings in bucket["strings"] for line in expand(strings.as_py()).splitlines(keepends=True)]
        ids = bucket["ids"].combine_chunks().flatten().to_numpy()
        numbers = bucket["numbers"].combine_chunks().flatten().to_numpy()
        sent = np.repeat(bucket["chunk"].to_numpy(), pa.compute.list_value_length(bucket["ids"]).to_numpy())
        order = np.lexsort((numbers, sent, ids))
        found = list(earlier_windows(b"".join(lines[i] for i in order.tolist()), ids[order]))
        string, first, windows, owner = (np.array(x, np.int64) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        return pa.table({"chunk": sent[order][string], "number": numbers[order][string], "first": first,
                         "windows": windows, "owner": owner})

    def cut(chunk: pa.Table, late: pa.Table) -> pa.Table:
        packed, ids = Packed(chunk["text"].combine_chunks(), common.value), document_ids(chunk)
        number, _, least = packed.numbered(ids)
        words, own = packed.words, ids[packed.row]
        # A string's windows all belong to the smallest id of this chunk, unless a smaller one came back.
        copies = own > least[number]
        edge = np.zeros(len(words.starts) + WINDOW + 1, np.int64)
        np.add.at(edge, packed.first[copies], 1)
        np.add.at(edge, (packed.first + packed.windows)[copies] + WINDOW - 1, -1)
        late = late.sort_by("number")
        back = late["number"].to_numpy()
        low, high = np.searchsorted(back, number), np.searchsorted(back, number, "right")
        hits = np.where(copies, 0, high - low)
        which = np.arange(hits.sum()) + np.repeat(low - (np.cumsum(hits) - hits), hits)
        start = np.repeat(packed.first, hits) + late["first"].to_numpy()[which]
        np.add.at(edge, start, 1)
        np.add.at(edge, start + late["windows"].to_numpy()[which] + WINDOW - 1, -1)
        removed = np.cumsum(edge)[:len(words.starts)] > 0
        gone = np.concatenate([[0], np.cumsum(removed)])[words.rows]
        texts = chunk["text"].to_pylist()
        row_start = np.concatenate([[0], np.cumsum([len((t or "").encode()) for t in texts])])
        kept = []
        for i, text in enumerate(texts):
            a, b = words.rows[i], words.rows[i + 1]
            if gone[i] == gone[i + 1]:
                kept.append(text or "")
                continue
            # Cut from each removed word's start to the next word's start.
            stops = np.append(words.starts[a + 1:b], row_start[i + 1])
            begins = np.flatnonzero(np.diff(removed[a:b].astype(np.int8), prepend=0) == 1)
            closes = np.flatnonzero(np.diff(removed[a:b].astype(np.int8), append=0) == -1)
            parts, at = [], row_start[i]
            for begin, close in zip(words.starts[a:b][begins], stops[closes]):
                parts.append(words.data[at:begin].tobytes())
                at = close
            parts.append(words.data[at:row_start[i + 1]].tobytes())
            kept.append(b"".join(parts).decode())
        place = chunk.schema.get_field_index("text")
        return (chunk.set_column(place, "text", pa.array(kept, pa.string())).drop_columns("chunk")
                .append_column("n_words", pa.array(np.diff(words.rows)))
                .append_column("n_removed", pa.array(np.diff(gone))))

    sent = docs.select("doc_id", "text", "chunk").groupBy("chunk").applyInArrow(
        send, "bucket bigint, chunk bigint, numbers array<bigint>, ids array<bigint>, strings binary")
    late = stored(sent.groupBy("bucket").applyInArrow(
        judge, "chunk bigint, number bigint, first bigint, windows bigint, owner bigint"), "repeated-windows")
    return docs.groupBy("chunk").cogroup(late.groupBy("chunk")).applyInArrow(
        cut, schema_with(docs.drop("chunk"), "n_words bigint, n_removed bigint"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them an earlier document already has as part of a long
    passage, and a digest of the words that stay."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spaced = F.col("text")
    for space in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    words = F.array_join(F.array_remove(F.split(spaced, " "), ""), " ")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
