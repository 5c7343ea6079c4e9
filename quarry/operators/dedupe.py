"""Removing exact repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Each distinct row once: rows are equal when every column is equal, NULL equal to
    NULL. Rows that share a key but differ elsewhere all stay. Copies are combined on each
    executor before the shuffle, so a row repeated many times costs one row per task."""
    return df.distinct()
