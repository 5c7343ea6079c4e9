"""Expressions that turn raw trip text into typed values, all JVM-side built-ins."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "missing" in the raw trip feed (the default NA tokens of the
# pandas CSV reader the feed was designed around).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# month/day/year hour:minute, one or two digits per part and a four-digit year.
TRIP_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})\z"
# A plain decimal number: optional sign, digits, optional point and fraction.
PLAIN_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"

# Substituted for a missing or unparseable pickup or dropoff time.
DEFAULT_TRIP_TIME = datetime.datetime(2013, 1, 1, 12, 2, 0)


def is_missing(c: Column) -> Column:
    """True when the raw field is NULL or one of the missing tokens."""
    return c.isNull() | c.isin(MISSING_TOKENS)


def present(c: Column) -> Column:
    """The field itself, or NULL when it is missing."""
    return F.when(~is_missing(c), c)


def trip_time_parts(c: Column, tokens_removed: bool = False) -> Column:
    """Month, day, year, hour and minute of a month/day/year hour:minute field as an array
    of numbers, or NULL when the field does not have that shape."""
    p = c if tokens_removed else present(c)
    # Spark puts the fields of a projection that has a function over an array into methods of their own. All fields of a
    # trip in one method are too much for the JVM to compile, and parse several times slower.
    return F.when(p.rlike(TRIP_TIME_PATTERN), F.transform(F.split(p, "[/ :]"), lambda part: part.cast("int")))


def trip_time_from_parts(parts: Column) -> Column:
    """The wall-clock ``timestamp_ntz`` of :func:`trip_time_parts`; NULL for an impossible
    date or time. There is no year 0."""
    return F.when(parts[2] >= 1, F.try_make_timestamp_ntz(
        years=parts[2], months=parts[0], days=parts[1], hours=parts[3], mins=parts[4], secs=F.lit(0)
    ))


def parse_trip_time(c: Column) -> Column:
    """Parse month/day/year hour:minute into a wall-clock ``timestamp_ntz``.

    Any other text, an impossible date or time, or a missing field gives NULL. Building
    the value from its parts keeps it free of session time zones and daylight-saving gaps.
    """
    return trip_time_from_parts(trip_time_parts(c))


def parse_plain_decimal(c: Column, precision: int = 10, scale: int = 2, tokens_removed: bool = False) -> Column:
    """Parse a plain decimal number and round it half away from zero to ``scale`` places.

    Junk text, missing tokens and values too large for ``decimal(precision, scale)`` give
    NULL. The cast reads all digits of the text and rounds once.
    """
    p = c if tokens_removed else present(c)
    return F.when(p.rlike(PLAIN_NUMBER_PATTERN), p.try_cast(f"decimal({precision},{scale})"))


def parse_whole_number(c: Column, max_digits: int = 8, tokens_removed: bool = False) -> Column:
    """Parse a plain decimal number rounded half away from zero to a whole ``int`` (in one
    rounding step); NULL when junk or with more than ``max_digits`` digits."""
    return parse_plain_decimal(c, precision=max_digits, scale=0, tokens_removed=tokens_removed).cast("int")
