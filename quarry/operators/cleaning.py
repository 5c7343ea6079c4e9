"""Turning raw trip lines into the typed, cleaned trips table.

The steps run in this order, all inside one shuffle-free stage:

1. :func:`parse_trip_fields` - missing tokens become NULL, times and numbers are parsed
   (junk becomes NULL), decimals are rounded half away from zero to their declared scale.
2. :func:`fill_trip_defaults` - fixed defaults for licence, medallion, payment type, fare,
   distance and the two times.
3. :func:`delete_zero_trips` - drop trips whose stored total or distance is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import (
    DEFAULT_TRIP_TIME,
    parse_plain_decimal,
    parse_trip_time,
    parse_whole_number,
    present,
    trip_time_from_parts,
    trip_time_parts,
)
from quarry.schemas import TRIP_NAMES

TIME_COLUMNS = ["pickup_datetime", "dropoff_datetime"]
TEXT_COLUMNS = ["medallion", "hack_license", "pickup_longitude", "pickup_latitude",
                "dropoff_longitude", "dropoff_latitude", "payment_type"]
DECIMAL_COLUMNS = ["trip_distance", "fare_amount", "surcharge", "mta_tax", "tip_amount",
                   "tolls_amount", "total_amount"]

# Values filled in for missing fields after parsing.
TEXT_DEFAULTS = {"medallion": "UNKNOWN", "hack_license": "UNKNOWN", "payment_type": "UNK"}
NUMBER_DEFAULTS = {"fare_amount": "0", "trip_distance": "0"}


def parsed_field(name: str, raw: Column) -> Column:
    """The typed value of one raw trip field, NULL when missing or unparseable."""
    if name in TIME_COLUMNS:
        return parse_trip_time(raw)
    if name == "trip_time_in_secs":
        return parse_whole_number(raw)
    if name in DECIMAL_COLUMNS:
        return parse_plain_decimal(raw, 10, 2)
    return present(raw)


def parse_trip_fields(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the 17 text fields into their declared types (NULL for missing or junk); the
    ``keep`` columns pass through unchanged.

    Times are split into their parts first, so that each is split once. No missing token looks like a time or a number,
    so only text fields are compared with the tokens.
    """
    def typed(name: str) -> Column:
        c = F.col(name)
        if name in TIME_COLUMNS:
            return trip_time_parts(c, tokens_removed=True)
        if name == "trip_time_in_secs":
            return parse_whole_number(c, tokens_removed=True)
        if name in DECIMAL_COLUMNS:
            return parse_plain_decimal(c, 10, 2, tokens_removed=True)
        return present(c)

    split_times = raw.select(*[typed(n).alias(n) for n in TRIP_NAMES], *keep)
    return split_times.select(*[trip_time_from_parts(F.col(n)).alias(n) if n in TIME_COLUMNS else F.col(n)
                                for n in TRIP_NAMES], *keep)


def fill_trip_defaults(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace NULLs with the fixed defaults: ``UNKNOWN`` licence and medallion, ``UNK``
    payment type, zero fare and distance, and 2013-01-01 12:02:00 for each time on its own."""
    cols = []
    for name in TRIP_NAMES:
        c = F.col(name)
        if name in TEXT_DEFAULTS:
            c = F.coalesce(c, F.lit(TEXT_DEFAULTS[name]))
        elif name in NUMBER_DEFAULTS:
            c = F.coalesce(c, F.lit(NUMBER_DEFAULTS[name]).cast("decimal(10,2)"))
        elif name in TIME_COLUMNS:
            c = F.coalesce(c, F.lit(DEFAULT_TRIP_TIME).cast("timestamp_ntz"))
        cols.append(c.alias(name))
    return parsed.select(*cols, *keep)


def load_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed trips from raw trip text: parse, then fill the defaults. The ``keep`` columns
    pass through unchanged."""
    return fill_trip_defaults(parse_trip_fields(raw, keep), keep)


def zero_trip() -> Column:
    """True for trips whose total or distance is zero; NULL when unknown."""
    return (F.col("total_amount") == 0) | (F.col("trip_distance") == 0)


def delete_zero_trips(trips: DataFrame) -> DataFrame:
    """Keep every trip except those whose total or distance is zero. A trip whose test is
    unknown (NULL total, non-zero distance) stays; negative amounts stay."""
    return trips.filter(~F.coalesce(zero_trip(), F.lit(False)))


def cleaned_trips(raw: DataFrame) -> DataFrame:
    """The cleaned trips every trip report reads: load rules, then the zero-trip delete."""
    return delete_zero_trips(load_trips(raw))
