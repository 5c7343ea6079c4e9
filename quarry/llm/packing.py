"""Packing of tokenised documents into training sequences of bounded length.

Documents are tokenised and cut into pieces of at most one sequence. The pieces go to groups of
bounded size, at random or along a stream of documents, and each group is packed on its own by first-fit
decreasing: the longest piece first, each into the first sequence with room. A tournament tree over
the sequences' free space finds that sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import group_count
from quarry.llm.words import batches_of

SEQUENCE = 2048
END_OF_TEXT = 1
GROUP_BYTES = 8 << 20
# How the byte-level vocabulary cuts text before it merges bytes.
ADDED = "<|endoftext|>"  # its id follows those of the merges
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def vocabulary(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level vocabulary from the lines of a rank file; kept for a worker's lifetime."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={ADDED: len(merges)})


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; of equal lengths the earlier item goes first."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # room[i]: the most free space of any bin below node i
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def tokenised_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE) -> DataFrame:
    """Cut every document's ids into pieces of at most ``capacity``: doc_id, slot, start, length,
    ids (little-endian unsigned 32-bit) and doc_tokens. NULL and empty texts have one id."""
    with open(vocabulary_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(vocabulary(ranks.value).encode, allowed_special="all")
        for batch in batches_of(batches, "text"):
            rows, starts, ids, totals = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                tokens = np.array([*encode(text or ""), END_OF_TEXT], "<u4")
                for start in range(0, len(tokens), capacity):
                    rows.append(row)
                    starts.append(start)
                    ids.append(tokens[start:start + capacity].tobytes())
                    totals.append(len(tokens))
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("slot").take(rows), pa.array(starts, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(totals, pa.int64())], ["doc_id", "slot", "start", "length", "ids", "doc_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("slot").cast("long").alias("slot"), "text")
            .mapInArrow(cut, "doc_id bigint, slot bigint, start bigint, length bigint, ids binary, doc_tokens bigint"))


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE,
                   group_bytes: int = GROUP_BYTES, seed: int = 0, slot: str | None = None) -> DataFrame:
    """Pack whole documents into sequences: the pieces of ``tokenised_pieces`` with sequence_id
    and offset. Each sequence is gapless from offset 0.

    Groups hold about ``group_bytes`` of text, so a task's memory does not grow with the corpus.
    Repeated rows are packed as often as they occur; an empty table gives no rows.

    ``slot`` names the column with each row's place in a stream, counted from 0, with about as much text
    in every slot. Each group then takes consecutive slots and sequence ids follow the stream, so
    what is more than a group apart there stays apart. Without it, groups are random.
    """
    docs = docs.withColumn("slot", F.col(slot) if slot else F.lit(None))
    groups = group_count(docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 8, group_bytes)

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("slot", "ascending"), ("doc_id", "ascending"), ("start", "ascending"), ("length", "ascending")])
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        ids = (group["part"][0].as_py() << 32) + bins
        return group.drop_columns(["part", "slot"]).append_column("sequence_id", pa.array(ids)).append_column(
            "offset", pa.array(offsets))

    pieces = tokenised_pieces(docs, vocabulary_file, capacity)
    if slot:
        slots = (docs.agg(F.max("slot")).first()[0] or 0) + 1
        part = F.floor(F.col("slot") * groups / slots)
    else:
        part = F.pmod(F.xxhash64("doc_id", "start", "doc_tokens", F.crc32("ids"), F.lit(seed)), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInArrow(
        pack, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")


def byte_vocabulary(folder: str | None = None) -> str:
    """The byte-level rank file in a folder of vocabularies, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), byte_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
