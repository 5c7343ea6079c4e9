"""Applying an order change feed (inserts, partial updates, deletes) to the orders table.

Changes take effect per order key in ``(changed_at, change_id)`` order, whatever order
they arrive in; a change id delivered twice counts once. The fold over each key's changes
is expressed as two grouped aggregations instead of a per-key loop:

* the last insert-or-delete of the key (``max_by`` on the change position) decides whether
  the key ends deleted or re-inserted, and with which values;
* for each column, the last non-NULL update value after that point overrides it.

Both are partial aggregates, so an order that changes very often does not gather its
changes in one place, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "o_orderkey"
CHANGE_COLUMNS = ["o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "o_comment"]
ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
                 "o_orderpriority", "o_clerk", "o_shippriority", "o_comment"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change id (redelivered copies are identical rows)."""
    return changes.dropDuplicates(["change_id"])


def change_summary(changes: DataFrame) -> DataFrame:
    """Per changed key: the last insert or delete, how many deletes, and the last non-NULL
    value of each column among updates after the last insert or delete."""
    pos = F.struct("changed_at", "change_id")
    reset = F.col("op").isin("I", "D")
    last = changes.groupBy(KEY).agg(
        F.max_by(F.when(reset, F.struct("op", *CHANGE_COLUMNS)), F.when(reset, pos)).alias("last_reset"),
        F.max(F.when(reset, pos)).alias("reset_pos"),
        F.count_if(F.col("op") == "D").alias("deletes"),
    )
    updates = (changes.filter(F.col("op") == "U")
               .select(KEY, pos.alias("pos"), *CHANGE_COLUMNS)
               .join(last.select(KEY, "reset_pos"), KEY)
               .filter(F.col("reset_pos").isNull() | (F.col("pos") > F.col("reset_pos")))
               .groupBy(KEY)
               .agg(*[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("pos"))).alias(f"u_{c}")
                      for c in CHANGE_COLUMNS]))
    return last.join(updates, KEY, "left")


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The orders table after the change feed.

    * Start: ``orders`` with exact repeated rows collapsed.
    * ``I``: the key's rows become one row with the change's values; ``o_clerk`` and
      ``o_shippriority`` are kept if the key existed, else NULL and 0.
    * ``U``: each non-NULL column replaces the value on every row of a present key; on an
      absent key it does nothing.
    * ``D``: removes every row of the key.
    Keys without changes pass unchanged. Applying the same feed again changes nothing.
    """
    start = orders.select(*ORDER_COLUMNS).distinct()
    summary = change_summary(distinct_changes(changes))

    def updated(c: str, current) -> F.Column:
        return F.coalesce(F.col(f"u_{c}"), current)

    kept = (start.join(summary, KEY, "left")
            .filter(F.col("last_reset").isNull())
            .select(KEY, *[updated(c, F.col(c)).alias(c) if c in CHANGE_COLUMNS else F.col(c)
                           for c in ORDER_COLUMNS[1:]]))
    base_info = start.groupBy(KEY).agg(F.min("o_clerk").alias("base_clerk"),
                                       F.min("o_shippriority").alias("base_shippriority"),
                                       F.lit(True).alias("base_exists"))
    existed = F.coalesce(F.col("base_exists"), F.lit(False)) & (F.col("deletes") == 0)
    inserted = (summary.filter(F.col("last_reset.op") == "I")
                .join(base_info, KEY, "left")
                .select(KEY,
                        *[updated(c, F.col(f"last_reset.{c}")).alias(c) if c in CHANGE_COLUMNS
                          else (F.when(existed, F.col("base_clerk")).alias(c) if c == "o_clerk"
                                else F.when(existed, F.col("base_shippriority")).otherwise(F.lit(0)).alias(c))
                          for c in ORDER_COLUMNS[1:]]))
    return kept.unionByName(inserted)
