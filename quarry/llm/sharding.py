"""A uniform shuffle of a corpus larger than memory, written as equal shards.

Pass one scatters the rows into memory-sized buckets by a seeded hash. Pass two shuffles each
bucket by Fisher-Yates and deals its rows out to the shards in turn, starting where the bucket
before it stopped, so shard sizes differ by one row at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import carrying, group_count, schema_with, shuffles_removed
from quarry.session import new_run_folder

BUCKET_BYTES = 16 << 20


@carrying("doc_id", "text")
def shuffled(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (the row's place in it, gapless from 0).

    Every order of the rows is possible and depends on ``seed`` alone. A bucket's rows are put
    into a fixed order first, so a repeated task gives the same result. NULLs and repeated
    rows are shuffled like any others; columns of the added names are replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    buckets = group_count(docs, size, bucket_bytes)
    docs = docs.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(buckets)))
    counts = np.zeros(buckets + 1, np.int64)
    for row in docs.groupBy("bucket").count().collect():
        counts[row["bucket"] + 1] = row["count"]
    before = counts.cumsum()

    def deal(bucket: pa.Table) -> pa.Table:
        number = bucket["bucket"][0].as_py()
        bucket = bucket.sort_by([("doc_id", "ascending"), ("text", "ascending")]).drop_columns("bucket")
        order = np.arange(len(bucket))
        np.random.default_rng([seed, number]).shuffle(order)  # Fisher-Yates
        place = before[number] + np.arange(len(bucket))
        return (bucket.take(pa.array(order)).append_column("shard", pa.array((place % shards).astype(np.int32)))
                .append_column("slot", pa.array(place // shards)))

    return docs.groupBy("bucket").applyInArrow(deal, schema_with(docs.drop("bucket"), "shard int, slot bigint"))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0,
                 bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write the shuffled rows as Parquet, one folder ``shard=N`` for each shard; ``slot`` gives
    the order. Existing folders are not overwritten."""
    with shuffles_removed(docs.sparkSession):
        shuffled(docs, shards, seed, bucket_bytes).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Write all documents as shuffled shards and report where each row went."""
    path = new_run_folder(spark, "shards")
    write_shards(spark.read.parquet(f"{folder}/documents.parquet"), path, shards)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(path).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
