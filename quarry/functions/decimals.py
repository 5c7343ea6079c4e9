"""Exact decimal arithmetic used by the reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value: str | int | float | Decimal) -> Column:
    """A decimal literal, so comparisons and arithmetic stay exact."""
    return F.lit(Decimal(str(value)))


def net_price(price: str = "l_extendedprice", discount: str = "l_discount") -> Column:
    """Discounted price of a line: extended price times (1 - discount), decimal(32,4)."""
    return F.col(price) * (F.lit(1) - F.col(discount))


def count_ratio(numerator: str, denominator: str, scale: int = 6) -> Column:
    """numerator / denominator for the named non-negative whole-count columns, rounded half up
    to ``scale`` places with exact integer division, as decimal(38, scale); NULL when the
    denominator is 0."""
    factor = 10 ** scale
    n, d = f"`{numerator}`", f"`{denominator}`"
    scaled = F.expr(f"(cast({n} as decimal(38,0)) * {2 * factor} + {d}) div ({d} * 2)")
    return F.when(F.col(denominator) > 0,
                  (scaled.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal(38,{scale})"))


def decimal_ratio(numerator: Column, denominator: Column, scale: int = 6) -> Column:
    """numerator / denominator for decimals, rounded half up to ``scale`` places; NULL when the
    denominator is 0 or NULL. Spark divides with 38 significant digits before rounding."""
    return F.try_divide(numerator, denominator).cast(f"decimal(38,{scale})")
