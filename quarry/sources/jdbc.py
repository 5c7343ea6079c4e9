"""Exporting the trips table to an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.schemas import TRIP_NAMES, TRIP_WIDTHS

# Column types used when the external table has to be created: text widths as declared,
# two-place decimals, whole seconds, wall-clock timestamps.
TRIP_JDBC_COLUMN_TYPES = ", ".join(
    [f"{c} VARCHAR({w})" for c, w in TRIP_WIDTHS.items()]
    + ["trip_time_in_secs INTEGER"]
    + [f"{c} DECIMAL(10,2)" for c in ("trip_distance", "fare_amount", "surcharge", "mta_tax",
                                      "tip_amount", "tolls_amount", "total_amount")]
)


def export_trips_jdbc(trips: DataFrame, url: str, table: str, properties: dict[str, str],
                      batch_size: int = 10000, partitions: int | None = None) -> DataFrame:
    """Insert the 17 named trip columns into ``table`` at ``url`` and return the external
    table read back.

    Each task inserts its rows in batches of ``batch_size`` and commits, so other sessions
    see the rows; existing rows stay. ``partitions`` caps the number of concurrent
    connections. A failed connection or insert raises.
    """
    rows = trips.select(*TRIP_NAMES)
    if partitions:
        rows = rows.coalesce(partitions)
    (rows.write.mode("append")
     .option("batchsize", str(batch_size))
     .option("createTableColumnTypes", TRIP_JDBC_COLUMN_TYPES)
     .jdbc(url, table, mode="append", properties=properties))
    # Without this, wall-clock times would come back as instants in the session's time zone.
    return (trips.sparkSession.read.option("preferTimestampNTZ", "true")
            .jdbc(url, table, properties=properties).select(*TRIP_NAMES))
