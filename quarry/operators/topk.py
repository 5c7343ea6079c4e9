"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per group: a group with millions of rows
    never travels or sorts whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
