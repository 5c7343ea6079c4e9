"""One stream of documents in which every source keeps its target share.

Each source's documents are put into random order and cut into blocks of about equal size.
With share w, block number j (from 0) is released at slot j / w, rounded down, and due at slot (j + 1) / w,
rounded up. The released block with the earliest deadline takes each slot, so at every slot each
source is less than one block away from its share of the slots so far, however long the stream is.
One task works out the slots in order, a few microseconds for each block; it never sees a document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import carrying, stored

# Shares are whole numbers of about this sum, so that slots are exact at any length.
SHARES = 1 << 50
# The least size of a block. In large corpora there are about so many blocks, and they are larger.
BLOCK_BYTES = 64 << 10
BLOCKS = 1_000_000
PART_BYTES = 32 << 20
ADDED = ["turn", "slot", "release", "deadline", "place"]


def quotas(weights: dict[str | None, float], period: int = SHARES) -> dict[str | None, int]:
    """Each source's share as a whole number, in all about ``period``."""
    total = sum(weights.values())
    return {source: max(1, round(weight / total * period)) for source, weight in weights.items()}


def schedule(shares: dict[str | None, int], length: int | None = None) -> Iterator[tuple[str | None, int, int]]:
    """(source, block, slot) for ``length`` slots, by earliest deadline among released blocks. By
    default as many slots as the shares' sum, after which the order of sources repeats."""
    total, count = sum(shares.values()), len(shares)
    sources, share, given = list(shares), list(shares.values()), [0] * count
    # Slot and source as one number: the deadlines of released blocks, and the releases of later ones.
    waiting = [-(-total // share[i]) * count + i for i in range(count)]
    heapq.heapify(waiting)
    later: list[int] = []
    for slot in range(total if length is None else length):
        while later and later[0] < (slot + 1) * count:
            i = heapq.heappop(later) % count
            heapq.heappush(waiting, -(-(given[i] + 1) * total // share[i]) * count + i)
        i = heapq.heappop(waiting) % count
        yield sources[i], given[i], slot
        given[i] += 1
        heapq.heappush(later, given[i] * total // share[i] * count + i)


def slots_of(sources: DataFrame) -> DataFrame:
    """The whole stream's slots from each source's weight and number of blocks: source (as s),
    block, turn, slot, release and deadline."""
    names = ["s", "block", "turn", "slot", "release", "deadline"]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in batch.to_pylist()),
                      key=lambda row: (row["source"] is None, row["source"] or ""))
        shares = quotas({row["source"]: row["weight"] for row in rows})
        blocks = {row["source"]: row["blocks"] for row in rows}
        total = sum(shares.values())
        length = max((-(-blocks[source] * total // share) for source, share in shares.items()), default=0)
        found: list[tuple] = []
        for source, number, slot in schedule(shares, length):
            turn, block = divmod(number, blocks[source])
            found.append((source, block, turn, slot, number * total // shares[source],
                          -(-(number + 1) * total // shares[source])))
            if len(found) == 1 << 16 or slot == length - 1:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*found), [pa.string(), pa.int64(), pa.int32(), *[pa.int64()] * 3])], names)
                found = []

    return sources.select("source", "weight", "blocks").repartition(1).mapInArrow(
        dealt, "s string, block long, turn int, slot long, release long, deadline long")


@carrying("doc_id", "text", "source")
def mixed(docs: DataFrame, weights: dict[str | None, float] | None = None, smoothing: float = 0.8,
          seed: int = 0, block_bytes: int | None = None) -> DataFrame:
    """Mix all documents to target weights per ``source`` and add where each one comes.

    The stream lasts until the source that needs longest has given all its blocks once; the
    others start over as often as that takes, so every document occurs at least once and the whole
    stream has the target shares. Without ``weights``, a source's weight is its size to the power
    ``smoothing``, which lifts small sources. Sources without a given weight above 0 are an error.

    Added: ``turn`` (how often the document came before), ``slot``, ``release`` and ``deadline`` of its
    block, ``place`` in the block. NULL is a source like any other; NULL and empty texts have a
    little size, so they fill blocks too; repeated rows follow each other. Columns of the added names are replaced.

    By default the blocks' size follows that of the corpus, so the schedule stays short.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16)
    corpus = docs.agg(F.sum("size")).first()[0] or 0
    block_bytes = block_bytes or max(BLOCK_BYTES, corpus // BLOCKS)
    docs = (docs.withColumn("key", F.xxhash64("doc_id", "text", F.lit(seed)))
            .withColumn("part", F.pmod("key", F.lit(1 + corpus // PART_BYTES))))
    # Sizes before each part of a source, so that no window spans a whole source.
    parts = stored(docs.groupBy("source", "part").agg(F.sum("size").alias("size")), "source-sizes")
    sources = (parts.groupBy("source").agg(F.sum("size").alias("size"))
               .withColumn("blocks", F.ceil(F.col("size") / block_bytes)))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", F.lit(float(smoothing))))
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "s string, weight double")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("s")), "left")
    if not sources.where("weight IS NULL OR weight <= 0").isEmpty():
        raise ValueError("every source needs a weight above 0")
    # Stored, the schedule's size is known, and Spark sends it to all executors only where it is small.
    slots = stored(slots_of(sources), "schedule")

    # By row, since equal rows would otherwise all start where the first one does.
    order = (Window.partitionBy("source", "part").orderBy("key", "doc_id", "text")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (parts.withColumn("before", F.sum("size").over(Window.partitionBy("source").orderBy("part")) - F.col("size"))
              .select(F.col("source").alias("s"), F.col("part").alias("p"), "before"))
    docs = (docs.withColumn("start", F.sum("size").over(order) - F.col("size"))
            .join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).drop("s", "p")
            .withColumn("start", F.col("start") + F.col("before"))
            .withColumn("at", F.floor(F.col("start") / block_bytes))
            .withColumn("place", F.col("start") - F.col("at") * block_bytes))
    return (docs.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("at") == F.col("block")))
            .drop("s", "size", "key", "part", "start", "before", "at", "block"))


def in_stream_order(mix: DataFrame) -> DataFrame:
    """The mixed documents and their ``slot`` in the order of the stream, over partitions of consecutive slots."""
    return (mix.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")
            .drop(*(name for name in ADDED if name != "slot")))


def mixed_order(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document comes in the mixed stream of all sources."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mixed(docs).select("doc_id", "source", *ADDED)
