"""Warehouse analyses beyond the standard report suite: rankings, roll-ups, running totals,
supplier and customer profiles, and approximate (sketch-based) distinct counts, quantiles
and heavy hitters.

Ranked outputs use ``row_number`` with a ``<= k`` filter, which Spark turns into a partial
group limit before the shuffle. Sketches are mergeable partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.decimals import count_ratio, dec, net_price
from quarry.operators.topk import top_k_per_group


def customer_order_summary(t) -> DataFrame:
    """Per ordering customer key: orders, first and last order date, total order value."""
    return (t["orders"].groupBy("o_custkey")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.min("o_orderdate").alias("first_order"),
                 F.max("o_orderdate").alias("last_order"),
                 F.sum("o_totalprice").alias("total_spend")))


def _lines_with_orders(t, *order_cols: str) -> DataFrame:
    lines = t["lineitem"].select("l_orderkey", net_price().alias("net"))
    orders = t["orders"].select("o_orderkey", *order_cols)
    return lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))


def customer_revenue_rank(t, k: int = 100) -> DataFrame:
    """The ``k`` customer keys with the highest lifetime net revenue, with their number of
    distinct orders; ties by key."""
    # Revenue per (customer, order) first, then per customer: the distinct-order count
    # becomes a plain count and no row expansion is needed for the distinct aggregate.
    per_order = (_lines_with_orders(t, "o_custkey")
                 .groupBy("o_custkey", "o_orderkey").agg(F.sum("net").alias("order_revenue")))
    per_customer = (per_order.groupBy("o_custkey")
                    .agg(F.sum("order_revenue").cast("decimal(38,4)").alias("revenue"),
                         F.count(F.lit(1)).alias("orders")))
    top = per_customer.orderBy(F.desc("revenue"), "o_custkey").limit(k)
    # The ranking window runs over the k rows left after the global top-k.
    w = Window.orderBy(F.desc("revenue"), "o_custkey")
    return top.select(F.row_number().over(w).alias("rank"), "o_custkey", "revenue", "orders")


def distinct_customers_approx(t, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct ordering customers per customer nation and order year, from a
    mergeable HLL sketch (exact for small counts)."""
    customers = t["customer"].select("c_custkey", "c_nationkey")
    nations = F.broadcast(t["nation"].select("n_nationkey", "n_name"))
    return (t["orders"].select("o_custkey", F.year("o_orderdate").alias("o_year"))
            .join(customers, F.col("o_custkey") == F.col("c_custkey"))
            .join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
            .groupBy("n_name", "o_year")
            .agg(F.hll_sketch_agg("o_custkey", lg_config_k).alias("sketch"))
            .select("n_name", "o_year",
                    F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("customers")))


def heavy_hitter_suppliers(t, share: str = "0.01") -> DataFrame:
    """Suppliers shipping at least ``share`` of all lines, with their line counts.

    Line counts per supplier are partial aggregates (combined on each executor), and the
    total is summed from those counts, so lineitem is scanned once and the shuffle carries
    one row per supplier and task.
    """
    counts = t["lineitem"].groupBy("l_suppkey").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    return counts.filter(F.col("lines") >= dec(share) * total)


def monthly_revenue_running(t) -> DataFrame:
    """Net revenue per order month and its running total.

    Months are few (one row per month after the aggregate), so the running-total window
    over the months is small whatever the size of lineitem.
    """
    monthly = (_lines_with_orders(t, "o_orderdate")
               .groupBy(F.trunc("o_orderdate", "month").alias("month"))
               .agg(F.sum("net").alias("revenue")))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month", "revenue", F.sum("revenue").over(w).cast("decimal(38,4)").alias("running_revenue"))


def nation_trade_matrix(t) -> DataFrame:
    """Shipped revenue and lines for every supplier nation and customer nation pair, per
    ship year."""
    nations = t["nation"].select("n_nationkey", "n_name")
    supp = (t["supplier"].select("s_suppkey", "s_nationkey")
            .join(F.broadcast(nations.select(F.col("n_nationkey").alias("sn_key"), F.col("n_name").alias("supp_nation"))),
                  F.col("s_nationkey") == F.col("sn_key")))
    cust = (t["customer"].select("c_custkey", "c_nationkey")
            .join(F.broadcast(nations.select(F.col("n_nationkey").alias("cn_key"), F.col("n_name").alias("cust_nation"))),
                  F.col("c_nationkey") == F.col("cn_key")))
    orders = t["orders"].select("o_orderkey", "o_custkey").join(cust, F.col("o_custkey") == F.col("c_custkey"))
    lines = t["lineitem"].select("l_orderkey", "l_suppkey", F.year("l_shipdate").alias("l_year"),
                                 net_price().alias("net"))
    return (lines.join(supp, F.col("l_suppkey") == F.col("s_suppkey"))
            .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
            .groupBy("supp_nation", "cust_nation", "l_year")
            .agg(F.sum("net").alias("revenue"), F.count(F.lit(1)).alias("lines")))


def part_cost_spread(t) -> DataFrame:
    """Per part key: number of suppliers and the lowest, highest and mean supply cost."""
    return (t["partsupp"].groupBy("ps_partkey")
            .agg(F.count_distinct("ps_suppkey").alias("suppliers"),
                 F.min("ps_supplycost").alias("min_cost"),
                 F.max("ps_supplycost").alias("max_cost"),
                 F.avg("ps_supplycost").alias("avg_cost")))


def revenue_rollup(t) -> DataFrame:
    """Net revenue and lines by customer region, nation and order year, with nation,
    region and grand subtotals. Only the sums per region, nation and year are rolled up."""
    regions = t["region"].select("r_regionkey", "r_name")
    nations = F.broadcast(t["nation"].select("n_nationkey", "n_name", "n_regionkey")
                          .join(F.broadcast(regions), F.col("n_regionkey") == F.col("r_regionkey")))
    customers = t["customer"].select("c_custkey", "c_nationkey")
    lines = _lines_with_orders(t, "o_custkey", "o_orderdate")
    return (lines.join(customers, F.col("o_custkey") == F.col("c_custkey"))
            .join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
            .groupBy("r_name", "n_name", F.year("o_orderdate").alias("o_year"))
            .agg(F.sum("net").alias("revenue"), F.count(F.lit(1)).alias("lines"))
            .rollup("r_name", "n_name", "o_year")
            .agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.sum("lines").alias("lines")))


def ship_delay_quantiles(t, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days from shipment to receipt, per
    ship mode, from a mergeable quantile sketch."""
    delay = F.datediff("l_receiptdate", "l_shipdate")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (t["lineitem"].filter(F.col("l_shipmode").isNotNull())
            .groupBy("l_shipmode").agg(q.alias("q"))
            .select("l_shipmode", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def supplier_late_rate(t) -> DataFrame:
    """Per supplier key: lines, lines received after their commit date, and that share."""
    counts = (t["lineitem"].groupBy("l_suppkey")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count_if(F.col("l_receiptdate") > F.col("l_commitdate")).alias("late_lines")))
    return counts.select("l_suppkey", "lines", "late_lines", count_ratio("late_lines", "lines").alias("late_rate"))


def supplier_revenue_rank(t, k: int = 5) -> DataFrame:
    """The ``k`` suppliers with the most shipped revenue in each supplier nation."""
    per_supplier = t["lineitem"].groupBy("l_suppkey").agg(F.sum(net_price()).alias("revenue"))
    suppliers = (t["supplier"].select("s_suppkey", "s_name", "s_nationkey")
                 .join(F.broadcast(t["nation"].select("n_nationkey", "n_name")),
                       F.col("s_nationkey") == F.col("n_nationkey")))
    joined = per_supplier.join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
    ranked = top_k_per_group(joined, ["n_name"], [F.desc("revenue"), F.asc("s_suppkey")], k)
    return ranked.select("n_name", "rank", "s_suppkey", "s_name", "revenue")


def order_total_mismatch(t, tolerance: str = "0.01") -> DataFrame:
    """Order rows whose stated total differs by more than ``tolerance`` from the sum of
    their lines' charges (extended price × (1 - discount) × (1 + tax)), and order rows
    with no lines at all (``lines`` 0, ``line_total`` NULL).

    Line charges are summed per order key first (partial aggregation, one shuffle), then
    joined to the order rows on the key.
    """
    charge = net_price() * (F.lit(1) + F.col("l_tax"))
    per_order = (t["lineitem"].groupBy(F.col("l_orderkey").alias("line_orderkey"))
                 .agg(F.sum(charge).alias("line_total"), F.count(F.lit(1)).alias("lines")))
    joined = (t["orders"].select("o_orderkey", "o_totalprice")
              .join(per_order, F.col("o_orderkey") == F.col("line_orderkey"), "left"))
    difference = (F.col("o_totalprice") - F.col("line_total")).cast("decimal(38,6)")
    return (joined.select("o_orderkey", "o_totalprice", "line_total",
                          F.coalesce(F.col("lines"), F.lit(0).cast("bigint")).alias("lines"),
                          difference.alias("difference"))
            .filter(F.col("line_total").isNull() | (F.abs(F.col("difference")) > dec(tolerance))))
