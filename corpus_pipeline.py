"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote and returns the columns of the documents table, source mixing
also each document's slot in the stream; the last returns the pieces of the packed sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.mixing import in_stream_order, mixed
from quarry.llm.near_duplicates import add_fingerprints, near_duplicate_groups
from quarry.llm.packing import byte_vocabulary, pack_documents
from quarry.llm.repeated_passages import without_repeats
from quarry.llm.storage import beside_others, scratch_removed, stored
from quarry.llm.toxicity import fit_examples, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose nearest labelled examples are mostly not toxic."""
    index = fit_examples(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
    return beside_others(docs, ("text",), lambda rows: score_toxicity(rows, index).where("toxicity < 0.5").select(*rows.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Documents without an id
    stay; fully repeated ones stay once. Of texts that share an id, only the copies go."""
    groups = near_duplicate_groups(docs, shingle=4, max_bits=4)
    later = groups.where("doc_id != component_id").select("doc_id", "fingerprint").distinct()

    def first_of_group(rows: DataFrame) -> DataFrame:
        kept = add_fingerprints(rows, shingle=4).join(later, ["doc_id", "fingerprint"], "left_anti")
        return kept.dropDuplicates(["doc_id", "text"]).select(*rows.columns)

    return beside_others(docs, ("doc_id", "text"), first_of_group)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the long passages that an earlier one already has."""
    kept = beside_others(docs, ("doc_id", "text"), lambda rows: without_repeats(rows).select(*rows.columns))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in the order of the mixed stream; those of small sources come again."""
    return beside_others(docs, ("doc_id", "text", "source"), lambda rows: in_stream_order(mixed(rows)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences along the mixed stream."""
    return pack_documents(docs, byte_vocabulary(), slot="slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``folder``, writing each one's result. What a stage stores on its way is
    deleted when its result is written."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        with scratch_removed(spark):
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"), scratch=False)
    return docs
