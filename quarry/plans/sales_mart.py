"""One wide sales table from the consistent warehouse, so that revenue and profit reports need no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.decimals import net_price
from quarry.sources.catalog import publish_table


def sales_lines(t) -> DataFrame:
    """One row per line, with its order, customer, part, supplier and the exact revenue, charge and profit.

    The small sides are joined first: customers to orders, and parts and suppliers to their offers. The lines then take
    part in two joins only. ``t`` must keep the foreign keys; lines without a partner are left out.
    """
    places = F.broadcast(t["nation"].join(F.broadcast(t["region"]), F.col("n_regionkey") == F.col("r_regionkey"))
                         .select("n_nationkey", "n_name", "r_name"))
    orders = (t["orders"].join(t["customer"], F.col("o_custkey") == F.col("c_custkey"))
              .join(places, F.col("c_nationkey") == F.col("n_nationkey"))
              .select("o_orderkey", "o_orderdate", "o_orderpriority", "o_custkey", "c_mktsegment",
                      F.col("n_name").alias("cust_nation"), F.col("r_name").alias("cust_region")))
    suppliers = (t["supplier"].join(places, F.col("s_nationkey") == F.col("n_nationkey"))
                 .select("s_suppkey", F.col("n_name").alias("supp_nation"), F.col("r_name").alias("supp_region")))
    offers = (t["partsupp"].join(t["part"], F.col("ps_partkey") == F.col("p_partkey"))
              .join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey"))
              .select("ps_partkey", "ps_suppkey", "ps_supplycost", "p_brand", "p_type", "supp_nation", "supp_region"))
    lines = (t["lineitem"].join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
             .join(offers, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey"))))
    revenue = net_price()
    return lines.select(
        "l_orderkey", "l_linenumber", "o_orderdate", "o_orderpriority", "l_shipdate", "l_shipmode", "o_custkey",
        "c_mktsegment", "cust_nation", "cust_region", "l_partkey", "p_brand", "p_type", "l_suppkey", "supp_nation",
        "supp_region", "l_quantity", revenue.cast("decimal(38,4)").alias("revenue"),
        (revenue * (F.lit(1) + F.col("l_tax"))).cast("decimal(38,6)").alias("charge"),
        (revenue - F.col("ps_supplycost") * F.col("l_quantity")).cast("decimal(38,4)").alias("profit"))


def build_sales_mart(spark: SparkSession, t, table: str, base: str) -> DataFrame:
    """Write the sales table as catalog table ``table``; a rerun replaces it in one step."""
    publish_table(sales_lines(t), table, base, mode="overwrite")
    return spark.table(table)
