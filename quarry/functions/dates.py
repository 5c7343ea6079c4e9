"""Date helpers for half-open report periods."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | datetime.date) -> datetime.date:
    if isinstance(value, datetime.date):
        return value
    return datetime.date.fromisoformat(value)


def add_months(day: datetime.date, months: int) -> datetime.date:
    """Calendar month arithmetic, clamping to the month's last day like SQL intervals."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    for d in (day.day, 30, 29, 28):
        try:
            return datetime.date(year, month, min(day.day, d))
        except ValueError:
            continue
    raise ValueError(day)


def in_period(c: Column, start: str | datetime.date, months: int) -> Column:
    """``start <= c < start + months``; the bounds are literals so the filter reaches the scan."""
    begin = as_date(start)
    end = add_months(begin, months)
    return (c >= F.lit(begin)) & (c < F.lit(end))


def wall_seconds(c: str | Column) -> Column:
    """Whole seconds of a wall-clock timestamp since 1970, free of time zones."""
    t = F.col(c) if isinstance(c, str) else c
    return F.unix_date(F.to_date(t)) * F.lit(86400).cast("bigint") + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


SHIP_YEAR, SHIP_MONTH = "ship_year", "ship_month"


def shipdate_range(lines, lower: datetime.date | None = None, upper: datetime.date | None = None,
                   lower_inclusive: bool = True, upper_inclusive: bool = False) -> Column:
    """A bound on ``l_shipdate``. When ``lines`` is read from a copy partitioned by ship year
    and month, the matching bound on those partition columns is added, so the scan opens
    only the months in range."""
    c = F.col("l_shipdate")
    cond = F.lit(True)
    if lower is not None:
        cond = cond & ((c >= F.lit(lower)) if lower_inclusive else (c > F.lit(lower)))
    if upper is not None:
        cond = cond & ((c <= F.lit(upper)) if upper_inclusive else (c < F.lit(upper)))
    if SHIP_YEAR in lines.columns and SHIP_MONTH in lines.columns:
        month = F.col(SHIP_YEAR) * 100 + F.col(SHIP_MONTH)
        if lower is not None:
            cond = cond & (month >= lower.year * 100 + lower.month)
        if upper is not None:
            cond = cond & (month <= upper.year * 100 + upper.month)
    return cond


def ship_period(lines, start: str | datetime.date, months: int) -> Column:
    """``start <= l_shipdate < start + months``, with partition pruning when available."""
    begin = as_date(start)
    return shipdate_range(lines, begin, add_months(begin, months))
