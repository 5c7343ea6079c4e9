"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame) -> DataFrame:
    """Point each node at the smallest node in reach of one link: every node's larger
    neighbours move to its smallest neighbour, which keeps components whole."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = (both.join(least, "a").where(F.col("b") > F.col("a"))
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    # Each node keeps its smallest target; its other targets are linked to that one instead.
    lowest = moved.groupBy("a").agg(F.min("b").alias("lowest"))
    return (moved.join(lowest, "a")
            .select(F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(F.col("b")).alias("a"),
                    F.col("lowest").alias("b"))
            .where("a != b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each linked node but
    the roots. ``links`` has the long columns a and b, with a > b.

    Each round replaces the links by fewer and shorter ones; hubs are combined before each
    shuffle and their links spread by skew-join handling. Rounds are checkpointed to the
    cluster's shared folder, and end when nothing changes.
    """
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = _stars(links).checkpoint()
