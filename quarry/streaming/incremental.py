"""Exactly-once incremental loads of arriving files into a table.

Each micro-batch is one load: it writes all rows of its new files to a fresh folder ``load=<id>``, records the files in
the ledger, and then adds the folder to the table as a partition. A load counts once its files are in the ledger. What a
stopped job wrote before that isn't part of the table, and files that are in the ledger are passed over. So neither a
replayed batch nor a lost checkpoint repeats or loses rows. Of earlier loads, a run reads only the ledger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import file_system
from quarry.sources.catalog import add_partitions, create_partitioned
from quarry.streaming.runner import run_to_end

SOURCE_FILE = "source_file"
LOAD = "load"
LEDGER_SCHEMA = f"{SOURCE_FILE} string, rows bigint, {LOAD} string"


def _path_below(spark: SparkSession, landing: str) -> Column:
    """The path of a row's file below the landing folder: files of one name in two subfolders are two files."""
    prefix = file_system(spark, landing)[1].toUri().getRawPath().rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    return F.substr(path, F.instr(path, prefix) + len(prefix))


def load_arrived_files(spark: SparkSession, files: DataFrame, landing: str, parse: Callable[[DataFrame], DataFrame],
                       table: str, table_folder: str, ledger_folder: str, checkpoint: str) -> None:
    """Parse every not-yet-loaded file of the stream ``files`` over the folder ``landing`` and append it to the catalog
    table ``table`` in ``table_folder``, recording ``(source_file, rows, load)`` in ``ledger_folder``.

    ``parse`` turns raw rows into typed rows and must pass the ``source_file`` column
    through. Open ``files`` with :func:`quarry.streaming.runner.arriving_files`.
    """
    tagged = files.withColumn(SOURCE_FILE, _path_below(spark, landing))
    fs, ledger = file_system(spark, ledger_folder)
    fs.mkdirs(ledger)

    def write(batch: DataFrame, batch_id: int) -> None:
        load = uuid.uuid4().hex
        folder = f"{table_folder}/{LOAD}={load}"
        known = loaded_files(spark, ledger_folder).select(SOURCE_FILE)
        parse(batch).join(known, SOURCE_FILE, "left_anti").write.parquet(folder)
        (spark.read.parquet(folder).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows"))
         .withColumn(LOAD, F.lit(load)).coalesce(1).write.mode("append").parquet(ledger_folder))
        add_partitions(spark, table, LOAD, [load])

    schema = parse(tagged).schema.add(LOAD, "string")
    if create_partitioned(spark, table, table_folder, schema, [LOAD]):
        known_loads = set()
    else:
        known_loads = {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    # Loads that a stopped job, or a lost catalog, left out of the table.
    recorded = {row[0] for row in loaded_files(spark, ledger_folder).select(LOAD).distinct().collect()}
    add_partitions(spark, table, LOAD, sorted(recorded - known_loads))
    run_to_end(tagged.writeStream.foreachBatch(write), checkpoint)
    spark.catalog.refreshTable(table)


def loaded_rows(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The rows loaded so far, without the bookkeeping columns."""
    return spark.table(table).select(*columns)


def loaded_files(spark: SparkSession, ledger_folder: str) -> DataFrame:
    """The ledger: each loaded file with its row count and load."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_folder)
