"""Document fingerprints that keep every shingle hash below a fixed fraction of all hashes.

A shingle is five consecutive words; a text with fewer words has one shingle, all its words.
Because the threshold is the same for every text, the sketch of a union is the union of
sketches, and the share of a short text's kept hashes found in a long text's sketch estimates
how much of the short text the long one contains. A text whose hashes all lie above the
threshold keeps its smallest one, so only texts without words have an empty sketch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import group_count, schema_with, without
from quarry.llm.words import batches_of, shingle_hashes, split_words, word_hashes

SHINGLE = 5
# High enough that texts of twenty words keep several hashes.
KEPT_SHARE = 1 / 2


def sketch_arrays(texts: pa.Array, kept_share: float) -> pa.Array:
    """The sorted distinct hashes that each text keeps, by their last 31 bits: enough to tell a text's shingles apart."""
    words = split_words(texts)
    hashes, first = shingle_hashes(word_hashes(words), words.rows, SHINGLE)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    keep = hashes < np.uint64(int(kept_share * 2 ** 64) - 1)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        keep |= hashes == np.repeat(np.minimum.reduceat(hashes, first[full]), np.diff(first)[full])
    rows, hashes = rows[keep], (hashes[keep] & np.uint64(0x7FFFFFFF)).astype(np.int32)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    offsets = np.searchsorted(rows[new], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[new]))


def add_sketches(docs: DataFrame, columns: dict[str, str], kept_share: float = KEPT_SHARE) -> DataFrame:
    """Add a sketch (array of int) for each text column; ``columns`` maps text column to
    sketch column. NULL and empty texts have empty sketches; columns of the added names are
    replaced. No shuffle."""
    docs = without(docs, *columns.values())

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches, next(iter(columns))):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(sketch_arrays(batch.column(c), kept_share) for c in columns)],
                [*batch.schema.names, *columns.values()])

    return docs.mapInArrow(sketched, schema_with(
        docs, ", ".join(f"`{c}` array<int>" for c in columns.values())))


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller sketch found in the other: 1 for two empty ones, 0 for one."""
    least = F.least(F.size(a), F.size(b))
    return (F.when(least > 0, F.size(F.array_intersect(a, b)) / least)
            .otherwise((F.size(a) == F.size(b)).cast("double")))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts taken together."""
    return F.array_sort(F.array_union(a, b))


def fingerprint_text(sketch: Column) -> Column:
    """A sketch as text: 8 hexadecimal digits for each hash, in order."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def with_next_text(docs: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """Add ``next_text``: the text of the next row by (doc_id, text), the first for the last.

    Spark sorts the ids alone, and only the first id of each range comes to the driver. The texts then go to these ranges, each range's first row also to the range before it, so every range finds its neighbours alone.
    NULL ids come first; NULL texts are empty.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(-2 ** 63)).alias("at"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    length = max(1, docs.count() // group_count(docs, F.octet_length("text") + 64, range_bytes))

    def every_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange(-done % length, batch.num_rows, length)))
            done += batch.num_rows

    ids = docs.select("at").repartitionByRange("at").sortWithinPartitions("at")
    firsts = np.unique(ids.mapInArrow(every_first, "at long").toPandas()["at"].to_numpy(np.int64))

    @F.pandas_udf("int")
    def range_of(at):
        import pandas as pd
        return pd.Series((np.searchsorted(firsts, at.to_numpy(), "right") - 1).astype(np.int32))

    @F.pandas_udf("boolean")
    def opens_range(at):
        import pandas as pd
        return pd.Series(firsts[np.searchsorted(firsts, at.to_numpy(), "right") - 1] == at.to_numpy())

    part = F.col("part")
    own = F.struct(part, F.lit(False).alias("guest"), F.lit(False).alias("last"))
    # The very first row also closes the last range.
    before = F.struct(F.when(part > 0, part - 1).otherwise(len(firsts) - 1).alias("part"), F.lit(True).alias("guest"),
                      (part == 0).alias("last"))
    placed = (docs.withColumns({"part": range_of("at"), "opens": opens_range("at")})
              .select("at", "doc_id", "text", F.inline(F.when(F.col("opens"), F.array(own, before)).otherwise(F.array(own)))))
    in_order = Window.partitionBy("part").orderBy("last", "at", "text")
    return (placed.withColumn("next_text", F.lead("text").over(in_order))
            .where(~F.col("guest")).select("doc_id", "text", "next_text"))


def edited_text_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints recognise a text after its last quarter was overwritten with the
    start of the next document, and how like the next document they find it."""
    docs = with_next_text(spark.read.parquet(f"{folder}/documents.parquet"))
    size = F.char_length("text")
    cut = F.floor(size / 4).cast("int")
    docs = (docs.withColumn("n_chars", size.cast("long"))
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), size - cut),
                                           F.substring("next_text", F.lit(1), cut)))
            .withColumn("edited_sha256", F.sha2("edited", 256)))
    sketched = add_sketches(docs, {"text": "sketch", "edited": "edited_sketch", "next_text": "next_sketch"})
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("sketch")).alias("fingerprint"),
        fingerprint_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
