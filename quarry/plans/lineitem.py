"""Lineitem publishing jobs: rule-based quarantine and a date-partitioned copy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.schemas import warehouse_names
from quarry.session import file_system
from quarry.sources.catalog import create_namespace, point_table

LINEITEM_COLUMNS = warehouse_names("lineitem")

# Quarantine rules, checked in this order; a row gets the first that applies.
QUARANTINE_RULES = ["null_column", "too_long", "orphan_order", "orphan_partsupp", "key_conflict", "repeated_row"]
# Declared widths checked by the too_long rule.
LINE_WIDTHS = {"l_returnflag": 1, "l_linestatus": 1, "l_shipinstruct": 25, "l_shipmode": 10, "l_comment": 44}


def label_lineitem(t) -> DataFrame:
    """Every lineitem row with ``reason``: the first quarantine rule it breaks, or NULL.

    * ``null_column``: any column NULL.
    * ``too_long``: text longer than its declared width.
    * ``orphan_order`` / ``orphan_partsupp``: no orders row with the key / no partsupp row
      with the part and supplier.
    * ``key_conflict``: another distinct row has the same order key and line number.
    * ``repeated_row``: an identical row exists; all copies but one.

    Whole rows are shuffled twice: to meet their partsupp row, and to meet their order and the other rows of their key.
    There, sorted rows show both whether a key has different rows and which of them are copies.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in LINEITEM_COLUMNS])
    too_long = reduce(lambda a, b: a | b, [F.length(F.col(c)) > w for c, w in LINE_WIDTHS.items()])
    order_keys = t["orders"].select(F.col("o_orderkey").alias("known_orderkey")).distinct()
    offer_keys = (t["partsupp"].select(F.col("ps_partkey").alias("known_partkey"),
                                       F.col("ps_suppkey").alias("known_suppkey")).distinct())
    same_key = Window.partitionBy("l_orderkey", "l_linenumber")
    in_order = same_key.orderBy(*[c for c in LINEITEM_COLUMNS if c not in ("l_orderkey", "l_linenumber")])
    labelled = (t["lineitem"].select(*LINEITEM_COLUMNS)
                .join(offer_keys, (F.col("l_partkey") == F.col("known_partkey"))
                      & (F.col("l_suppkey") == F.col("known_suppkey")), "left")
                .repartition("l_orderkey")
                # Equal rows share a rank, and the lowest row of a key has rank 1.
                .withColumn("rank", F.rank().over(in_order)).withColumn("place", F.row_number().over(in_order))
                .withColumn("highest_rank", F.max("rank").over(same_key))
                .join(order_keys, F.col("l_orderkey") == F.col("known_orderkey"), "left"))
    reason = (F.when(any_null, F.lit("null_column"))
              .when(too_long, F.lit("too_long"))
              .when(F.col("known_orderkey").isNull(), F.lit("orphan_order"))
              .when(F.col("known_partkey").isNull(), F.lit("orphan_partsupp"))
              .when(F.col("highest_rank") > 1, F.lit("key_conflict"))
              .when(F.col("place") > F.col("rank"), F.lit("repeated_row")))
    return labelled.select(*LINEITEM_COLUMNS, reason.alias("reason"))


def quarantine_lineitem(spark: SparkSession, t, base: str, namespace: str = "warehouse") -> DataFrame:
    """Split lineitem into the published ``<namespace>.lineitem`` table and the
    ``<namespace>.lineitem_quarantine`` table (rows with their reason).

    The labelled rows are computed and written once, partitioned by outcome; both tables are
    then pointed at their partition folder, so no row is written twice. Returns the
    quarantine table.
    """
    staged = f"{base}/lineitem-split"
    labelled = label_lineitem(t)
    outcome = F.when(F.col("reason").isNull(), F.lit("published")).otherwise(F.lit("quarantined"))
    labelled.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(staged)
    create_namespace(spark, f"{namespace}.lineitem")
    published = f"{staged}/outcome=published"
    quarantined = f"{staged}/outcome=quarantined"
    for path in (published, quarantined):
        _ensure_folder(spark, path, labelled.schema)
    point_table(spark, f"{namespace}.lineitem", published, labelled.drop("reason").schema)
    point_table(spark, f"{namespace}.lineitem_quarantine", quarantined)
    return spark.table(f"{namespace}.lineitem_quarantine").select(*LINEITEM_COLUMNS, "reason")


def _ensure_folder(spark: SparkSession, path: str, schema) -> None:
    """An outcome with no rows writes no folder; give it an empty table instead."""
    fs, folder = file_system(spark, path)
    if not fs.exists(folder):
        spark.createDataFrame([], schema).write.parquet(path)


def write_partitioned_by_ship_month(t, path: str) -> None:
    """Write every lineitem row once into ``path``, partitioned by ``ship_year`` and
    ``ship_month`` of ``l_shipdate``; a rerun replaces the folder's content.

    Rows are range-partitioned on (year, month, order key) first, so each task writes one
    or two month folders and a busy month is spread over several tasks and files.
    """
    (t["lineitem"].select(*LINEITEM_COLUMNS)
     .withColumn("ship_year", F.year("l_shipdate"))
     .withColumn("ship_month", F.month("l_shipdate"))
     .repartitionByRange("ship_year", "ship_month", "l_orderkey")
     .write.mode("overwrite").partitionBy("ship_year", "ship_month").parquet(path))


def rows_per_ship_month(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned folder read back, counted per (ship_year, ship_month)."""
    return (spark.read.parquet(path).groupBy("ship_year", "ship_month")
            .agg(F.count(F.lit(1)).alias("rows")))
