"""Every past and present state of each order, from the starting orders and the change feed.

Changes follow the rules of :mod:`quarry.operators.upsert`. Those of one order at the same moment take effect together.

An order's changes are replayed a day at a time. Each day opens with what the days before it left behind, taken from
one combined row per order and day. So an order that changes very often is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.upsert import CHANGE_COLUMNS, KEY, ORDER_COLUMNS, distinct_changes

# What a moment's changes leave behind. NULL means that they leave it as it was. Column values are in a struct, since an
# insert may set a column to NULL.
EFFECTS = [*CHANGE_COLUMNS, "reset", "deleted"]


def _latest(effect: str, at: str) -> Column:
    return F.max_by(effect, F.when(F.col(effect).isNotNull(), F.col(at))).alias(effect)


def moments(changes: DataFrame) -> DataFrame:
    """The joint effect of each order's changes at one moment: the last value set per column, the last insert or delete
    (``reset``), and whether there was a delete."""
    effects = [F.when((F.col("op") != "U") | F.col(c).isNotNull(), F.struct(F.col(c).alias("value"))).alias(c)
               for c in CHANGE_COLUMNS]
    effects += [F.when(F.col("op") != "U", F.col("op")).alias("reset"), F.when(F.col("op") == "D", True).alias("deleted")]
    return (distinct_changes(changes).select(KEY, "changed_at", "change_id", *effects)
            .groupBy(KEY, "changed_at").agg(*[_latest(e, "change_id") for e in EFFECTS])
            .withColumn("day", F.to_date("changed_at")))


def _starting_state(start: DataFrame) -> DataFrame:
    """Per order: its number of rows, and each column's value where all of them agree."""
    def agreed(c: str) -> Column:
        alike = F.min(c).eqNullSafe(F.max(c)) & F.count(c).isin(0, F.count(F.lit(1)))
        return F.when(alike, F.struct(F.min(c).alias("value"))).alias(f"start_{c}")

    return start.groupBy(KEY).agg(F.count(F.lit(1)).alias("start_rows"), *[agreed(c) for c in ORDER_COLUMNS[1:]],
                                  F.min("o_clerk").alias("kept_clerk"), F.min("o_shippriority").alias("kept_priority"))


def _state() -> Column:
    """All that tells two states of an order apart; NULL while it has no rows."""
    kept = F.col("deleted").isNull() & F.col("start_rows").isNotNull()
    inserted = F.struct(F.lit(1).cast("bigint").alias("rows"), *[F.col(c) for c in CHANGE_COLUMNS],
                        F.struct(F.when(kept, F.col("kept_clerk")).alias("value")).alias("o_clerk"),
                        F.struct(F.when(kept, F.col("kept_priority")).otherwise(0).alias("value")).alias("o_shippriority"))
    updated = F.struct(F.col("start_rows").alias("rows"),
                       *[F.coalesce(c, f"start_{c}").alias(c) for c in CHANGE_COLUMNS],
                       F.col("start_o_clerk").alias("o_clerk"), F.col("start_o_shippriority").alias("o_shippriority"))
    return F.when(F.col("reset") == "I", inserted).when(F.col("reset").isNull() & F.col("start_rows").isNotNull(), updated)


def changed_periods(start: DataFrame, changes: DataFrame) -> DataFrame:
    """The periods that changes begin: ``valid_from``, ``valid_to``, the effects that hold and the order's ``state``."""
    effects = moments(changes)
    days = effects.groupBy(KEY, "day").agg(*[_latest(e, "changed_at") for e in EFFECTS])
    earlier = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(KEY, "day", *[F.last(e, ignorenulls=True).over(earlier).alias(e) for e in EFFECTS])

    in_day = Window.partitionBy(KEY, "day").orderBy("changed_at")
    touched = start.join(days.select(KEY).distinct(), KEY, "left_semi")
    states = (effects.unionByName(opening, allowMissingColumns=True)
              .select(KEY, "day", "changed_at", *[F.last(e, ignorenulls=True).over(in_day).alias(e) for e in EFFECTS])
              .join(_starting_state(touched), KEY, "left")
              .withColumn("state", _state()))
    begun = (states.withColumn("before", F.lag("state").over(in_day))
             .where(F.col("changed_at").isNotNull() & ~F.col("state").eqNullSafe(F.col("before"))))
    next_day = (begun.groupBy(KEY, "day").agg(F.min("changed_at").alias("first"))
                .select(KEY, "day", F.lead("first").over(Window.partitionBy(KEY).orderBy("day")).alias("next_day")))
    return (begun.withColumn("next", F.lead("changed_at").over(in_day)).join(next_day, [KEY, "day"])
            .select(KEY, *EFFECTS, "state", F.col("changed_at").alias("valid_from"), F.coalesce("next", "next_day").alias("valid_to")))


def order_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Each order's rows in every period in which they held, with ``valid_from`` (NULL: from the start) and ``valid_to``
    (NULL: still valid). A period begins only where the order's rows differ from those before. Deleted orders keep their
    past periods."""
    start = orders.select(*ORDER_COLUMNS).distinct()
    periods = changed_periods(start, changes)
    span = ["valid_from", "valid_to"]

    first = periods.groupBy(KEY).agg(F.min("valid_from").alias("valid_to"))
    starting = start.join(first, KEY, "left").withColumn("valid_from", F.lit(None).cast(periods.schema["valid_from"].dataType))
    updates = periods.where("reset IS NULL AND state IS NOT NULL").select(KEY, *[F.col(c).alias(f"new_{c}") for c in CHANGE_COLUMNS], *span)
    updated = start.join(updates, KEY).select(
        KEY, *[F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}.value")).otherwise(F.col(c)).alias(c)
               if c in CHANGE_COLUMNS else c for c in ORDER_COLUMNS[1:]], *span)
    inserted = periods.where("reset = 'I'").select(KEY, *[F.col(f"state.{c}.value").alias(c) for c in ORDER_COLUMNS[1:]], *span)
    return starting.unionByName(updated).unionByName(inserted).select(*ORDER_COLUMNS, *span)
