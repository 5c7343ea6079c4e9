"""Checks on the raw trip feed and the loaded trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import is_missing
from quarry.operators.cleaning import DECIMAL_COLUMNS, TIME_COLUMNS, parsed_field
from quarry.operators.integrity import column_checks
from quarry.schemas import TRIP_NAMES, TRIP_WIDTHS

DEFAULTED_WHEN_MISSING = {"medallion", "hack_license", "payment_type"}
DEFAULTED_WHEN_MISSING_OR_INVALID = {"pickup_datetime", "dropoff_datetime", "fare_amount", "trip_distance"}


def trip_column_check(trips: DataFrame) -> DataFrame:
    """Values of the loaded trips that exceed the declared text widths; one row per width
    rule (``<column>_length``), table name ``trips``."""
    return column_checks("trips", trips, [], TRIP_WIDTHS)


def trip_load_quality(raw: DataFrame) -> DataFrame:
    """Per raw column: missing values, present values that fail the column's parse rule,
    and values the load replaces with a fixed default. One pass over the feed."""
    aggs = []
    for name in TRIP_NAMES:
        c = F.col(name)
        missing = is_missing(c)
        parseable = name in TIME_COLUMNS or name in DECIMAL_COLUMNS or name == "trip_time_in_secs"
        invalid = (~missing & parsed_field(name, c).isNull()) if parseable else F.lit(False)
        if name in DEFAULTED_WHEN_MISSING:
            defaulted = missing
        elif name in DEFAULTED_WHEN_MISSING_OR_INVALID:
            defaulted = missing | invalid
        else:
            defaulted = F.lit(False)
        aggs += [F.count_if(missing).alias(f"{name}__missing"),
                 F.count_if(invalid).alias(f"{name}__invalid"),
                 F.count_if(defaulted).alias(f"{name}__defaulted")]
    wide = raw.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("column_name"),
                              F.col(f"{n}__missing").alias("missing"),
                              F.col(f"{n}__invalid").alias("invalid"),
                              F.col(f"{n}__defaulted").alias("defaulted")) for n in TRIP_NAMES])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """Raw lines occurring more than once (all 17 fields equal, NULL equal to NULL), with
    their number of copies. Grouping combines copies on each executor first."""
    return (raw.groupBy(*TRIP_NAMES).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))
