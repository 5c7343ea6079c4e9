"""Map cells and exact values of coordinates given as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.decimals import dec
from quarry.functions.parsing import PLAIN_NUMBER_PATTERN

# The largest longitude and latitude either side of zero.
LONGITUDE_LIMIT, LATITUDE_LIMIT = 180, 90


def map_cell(coordinate: Column, limit: int) -> Column:
    """A plain decimal coordinate rounded down to a multiple of 0.01, so -73.985 becomes -73.99.

    NULL for anything else: missing or junk text, zero, or a value outside ``-limit`` to ``limit``. Digits beyond
    the second decimal only matter for being there or not, so any number of them is exact.
    """
    # No missing token looks like a plain number.
    text = F.when(coordinate.rlike(PLAIN_NUMBER_PATTERN), coordinate)
    whole = F.length(F.substring_index(text, ".", 1))
    toward_zero = text.substr(F.lit(1), whole + 3).try_cast("decimal(38,2)")
    more = F.ltrim(text.substr(whole + 4, F.length(text)), F.lit("0")) != ""
    size = F.abs(toward_zero)
    usable = ((size != 0) | more) & ((size < limit) | ((size == limit) & ~more))
    below = F.when(text.startswith("-") & more, dec("0.01")).otherwise(dec("0.00"))
    return F.when(usable, (toward_zero - below).cast("decimal(5,2)"))


def exact_coordinate(coordinate: Column) -> Column:
    """The unrounded value of a coordinate that has a map cell, with up to 33 decimals."""
    return coordinate.try_cast("decimal(37,33)")
