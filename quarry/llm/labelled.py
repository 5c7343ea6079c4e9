"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; NULL ids are in 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    folds: int = 5) -> pa.Table:
    """At most ``max_rows`` labelled texts from outside fold 0, chosen by a hash of their id.

    Columns: doc_id, text, label (0 or 1). Rows without id, text or label are left out; of a
    repeated id the largest label and the smallest text count. Only the chosen ids, a table
    of ``max_rows`` rows, are broadcast; only the chosen texts reach the driver.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull()
                     & (fold(F.col("doc_id"), folds) != 0))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label"))
            .orderBy("doc_id").toArrow())
