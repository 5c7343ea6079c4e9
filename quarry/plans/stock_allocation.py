"""Sharing out the suppliers' stock among open order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import stored


def allocate_stock(t, scratch: str) -> DataFrame:
    """What each open line gets of its part and supplier's stock, oldest order first, and whether its order can ship whole.

    Lines take turns by order date, order key and line number; the last one served may get a part of its quantity. A stock
    or quantity below 0 counts as 0. The allocation is stored below ``scratch``, a new folder, since orders are judged from it.

    What earlier days take is summed from one row per day, so lines are only put in order within a day: no task holds
    all lines of a part that everybody orders.
    """
    stock, day = ["l_partkey", "l_suppkey"], ["l_partkey", "l_suppkey", "o_orderdate"]
    lines = (t["lineitem"].where(F.col("l_linestatus") == "O")
             .join(t["orders"].select("o_orderkey", "o_orderdate"), F.col("l_orderkey") == F.col("o_orderkey"))
             .select("l_orderkey", "l_linenumber", *day, "l_quantity", F.greatest("l_quantity", F.lit(0)).alias("wanted")))

    so_far = Window.partitionBy(*stock).orderBy("o_orderdate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offers = t["partsupp"].select(F.col("ps_partkey").alias("l_partkey"), F.col("ps_suppkey").alias("l_suppkey"),
                                  F.greatest("ps_availqty", F.lit(0)).alias("available"))
    days = (lines.groupBy(*day).agg(F.sum("wanted").alias("day_wanted"))
            .withColumn("earlier", F.sum("day_wanted").over(so_far) - F.col("day_wanted"))
            .join(offers, stock).select(*day, (F.col("available") - F.col("earlier")).alias("left")))

    within_day = (Window.partitionBy(*day).orderBy("l_orderkey", "l_linenumber")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    remaining = F.col("left") - (F.sum("wanted").over(within_day) - F.col("wanted"))
    served = stored(lines.join(days, day)
                    .withColumn("allocated", F.greatest(F.least("wanted", remaining), F.lit(0)).cast("decimal(15,2)")),
                    f"{scratch}/allocated")
    waiting = served.where("allocated < wanted").select(F.col("l_orderkey").alias("waiting")).distinct()
    return (served.join(waiting, F.col("l_orderkey") == F.col("waiting"), "left")
            .select("l_orderkey", "l_linenumber", *stock, "l_quantity", "allocated", F.col("waiting").isNull().alias("order_ready")))
