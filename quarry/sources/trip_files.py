"""Reading the raw trip file and publishing the typed trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.cleaning import delete_zero_trips, load_trips
from quarry.schemas import TRIPS_RAW_SCHEMA
from quarry.session import split_size
from quarry.sources.catalog import publish_table, table_location

# Compressed bytes that one task loads, about 300,000 trips. Decompressing and parsing them takes it half a minute.
BYTES_A_TASK = 16 * 1024 * 1024


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless, comma-separated UTF-8 trip text (bz2 or plain) by position into the
    17 raw string fields.

    The schema is fixed, so nothing is inferred and no extra pass over the file runs. bz2
    is a splittable codec: one large file is read by many tasks. A missing or unreadable
    file raises instead of being skipped; a line with the wrong number of fields fails the
    read.
    """
    return (spark.read
            .schema(TRIPS_RAW_SCHEMA)
            .option("header", "false")
            .option("sep", ",")
            .option("quote", '"')
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def load_trip_file(spark: SparkSession, path: str, table: str, base: str, mode: str = "append") -> DataFrame:
    """Load a raw trip file into the typed trips table ``table``.

    Creates the namespace and table when absent; ``append`` adds the file's rows (a repeated
    append duplicates them), ``overwrite`` replaces the table's rows. New table folders go
    below ``base``. Returns the table.
    """
    typed = load_trips(read_trips_csv(spark, path))
    with split_size(spark, BYTES_A_TASK):
        publish_table(typed, table, base, mode=mode)
    return spark.table(table)


def clean_trips_table(spark: SparkSession, table: str, base: str) -> DataFrame:
    """Delete zero-total and zero-distance trips from ``table``.

    The kept rows go to a new folder and the table is then switched to it, so the job never
    reads and overwrites the same files. Rerunning it changes nothing.
    """
    source = table_location(spark, table)
    kept = delete_zero_trips(spark.read.parquet(source))
    publish_table(kept, table, base, mode="overwrite")
    return spark.table(table)
