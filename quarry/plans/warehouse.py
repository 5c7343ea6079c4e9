"""The 22 parameterised decision-support reports over the supply-chain warehouse.

Each report takes a table set (``t["lineitem"]`` and so on, see
:mod:`quarry.sources.tables`) and keyword parameters whose defaults are the suite's
standard values. Reports return lazy DataFrames with exact decimal arithmetic.

Plan notes that matter at scale:

* Filters and column selections come first so they reach the Parquet scan.
* Only nation and region, whose size never grows, get a broadcast hint; every other join is
  left to adaptive execution, which broadcasts a side only after measuring it.
* Correlated subqueries become aggregate-then-join (partial aggregation before the shuffle)
  rather than windows, so a hot key never lands whole in one task.
* Scalar subqueries use ``DataFrame.scalar()``; Spark runs them once and reuses exchanges.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import as_date, in_period, ship_period, shipdate_range
from quarry.functions.decimals import dec, decimal_ratio, net_price


def _region_nations(t, region: str) -> DataFrame:
    """Nation keys and names of one region; at most 25 rows, safe to broadcast."""
    regions = t["region"].filter(F.col("r_name") == region).select("r_regionkey")
    nations = t["nation"].select("n_nationkey", "n_name", "n_regionkey")
    return F.broadcast(
        nations.join(F.broadcast(regions), F.col("n_regionkey") == F.col("r_regionkey"))
        .select("n_nationkey", "n_name")
    )


def _nation(t, name: str) -> DataFrame:
    return F.broadcast(t["nation"].filter(F.col("n_name") == name).select("n_nationkey", "n_name"))


def pricing_summary(t, days: int = 108) -> DataFrame:
    """Totals and means of shipped lines per return flag and line status, up to
    1998-12-01 minus ``days``."""
    cutoff = datetime.date(1998, 12, 1) - datetime.timedelta(days=days)
    net = net_price()
    lines = t["lineitem"]
    return (
        lines
        .filter(shipdate_range(lines, upper=cutoff, upper_inclusive=True))
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.sum("l_quantity").alias("sum_qty"),
            F.sum("l_extendedprice").alias("sum_base_price"),
            F.sum(net).alias("sum_disc_price"),
            F.sum(net * (F.lit(1) + F.col("l_tax"))).alias("sum_charge"),
            F.avg("l_quantity").alias("avg_qty"),
            F.avg("l_extendedprice").alias("avg_price"),
            F.avg("l_discount").alias("avg_disc"),
            F.count(F.lit(1)).alias("count_order"),
        )
        .orderBy("l_returnflag", "l_linestatus")
    )


def min_cost_supplier(t, size: int = 30, type_suffix: str = "STEEL", region: str = "ASIA") -> DataFrame:
    """Suppliers of the region offering a part of the given size and type at the lowest
    supply cost found in that region; ties all stay. Top 100 by balance."""
    parts = (t["part"].filter((F.col("p_size") == size) & F.col("p_type").endswith(type_suffix))
             .select("p_partkey", "p_mfgr"))
    suppliers = (t["supplier"]
                 .select("s_suppkey", "s_name", "s_address", "s_nationkey", "s_phone", "s_acctbal", "s_comment")
                 .join(_region_nations(t, region), F.col("s_nationkey") == F.col("n_nationkey")))
    offers = (t["partsupp"].select("ps_partkey", "ps_suppkey", "ps_supplycost")
              .join(parts, F.col("ps_partkey") == F.col("p_partkey"))
              .join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey")))
    cheapest = offers.groupBy(F.col("ps_partkey").alias("min_partkey")).agg(
        F.min("ps_supplycost").alias("min_cost"))
    return (
        offers.join(cheapest, (F.col("ps_partkey") == F.col("min_partkey"))
                    & (F.col("ps_supplycost") == F.col("min_cost")))
        .select("s_acctbal", "s_name", "n_name", "p_partkey", "p_mfgr", "s_address", "s_phone", "s_comment")
        .orderBy(F.desc("s_acctbal"), "n_name", "s_name", "p_partkey")
        .limit(100)
    )


def shipping_priority(t, segment: str = "AUTOMOBILE", date: str = "1995-03-13") -> DataFrame:
    """The ten orders of a market segment, placed before and shipped after ``date``, with
    the most unshipped revenue."""
    day = F.lit(as_date(date))
    customers = t["customer"].filter(F.col("c_mktsegment") == segment).select("c_custkey")
    orders = (t["orders"].filter(F.col("o_orderdate") < day)
              .select("o_orderkey", "o_custkey", "o_orderdate", "o_shippriority")
              .join(customers, F.col("o_custkey") == F.col("c_custkey")))
    lines = (t["lineitem"].filter(shipdate_range(t["lineitem"], lower=as_date(date), lower_inclusive=False))
             .select("l_orderkey", net_price().alias("net")))
    return (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_orderkey", "o_orderdate", "o_shippriority")
        .agg(F.sum("net").alias("revenue"))
        .select("l_orderkey", "revenue", "o_orderdate", "o_shippriority")
        .orderBy(F.desc("revenue"), "o_orderdate", "l_orderkey")
        .limit(10)
    )


def order_priority(t, start: str = "1995-01-01") -> DataFrame:
    """Orders of the quarter from ``start`` with at least one line received after its
    commit date, counted per priority."""
    late = (t["lineitem"].filter(F.col("l_commitdate") < F.col("l_receiptdate"))
            .select("l_orderkey"))
    return (
        t["orders"].filter(in_period(F.col("o_orderdate"), start, 3))
        .select("o_orderkey", "o_orderpriority")
        .join(late, F.col("o_orderkey") == F.col("l_orderkey"), "left_semi")
        .groupBy("o_orderpriority")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("o_orderpriority")
    )


def local_supplier_volume(t, region: str = "MIDDLE EAST", start: str = "1994-01-01") -> DataFrame:
    """Revenue per nation of the region for one year, counting lines whose customer and
    supplier share that nation."""
    nations = _region_nations(t, region)
    customers = (t["customer"].select("c_custkey", "c_nationkey")
                 .join(nations.select("n_nationkey"), F.col("c_nationkey") == F.col("n_nationkey"), "left_semi"))
    suppliers = (t["supplier"].select("s_suppkey", "s_nationkey")
                 .join(nations.select("n_nationkey"), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi"))
    orders = (t["orders"].filter(in_period(F.col("o_orderdate"), start, 12))
              .select("o_orderkey", "o_custkey")
              .join(customers, F.col("o_custkey") == F.col("c_custkey")))
    lines = t["lineitem"].select("l_orderkey", "l_suppkey", net_price().alias("net"))
    return (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(suppliers, (F.col("l_suppkey") == F.col("s_suppkey"))
              & (F.col("c_nationkey") == F.col("s_nationkey")))
        .join(nations, F.col("s_nationkey") == F.col("n_nationkey"))
        .groupBy("n_name")
        .agg(F.sum("net").alias("revenue"))
        .orderBy(F.desc("revenue"))
    )


def revenue_change(t, start: str = "1994-01-01", discount: str | Decimal = "0.06",
                   quantity: int = 24) -> DataFrame:
    """Revenue added in one year had discounts within 0.01 of ``discount`` on lines below
    ``quantity`` not been given."""
    d = Decimal(str(discount))
    step = Decimal("0.01")
    return (
        t["lineitem"]
        .filter(ship_period(t["lineitem"], start, 12)
                & F.col("l_discount").between(dec(d - step), dec(d + step))
                & (F.col("l_quantity") < F.lit(quantity)))
        .agg(F.sum(F.col("l_extendedprice") * F.col("l_discount")).alias("revenue"))
    )


def volume_shipping(t, nation_a: str = "JAPAN", nation_b: str = "INDIA") -> DataFrame:
    """Revenue shipped in 1995-1996 between two nations, both directions, per supplier
    nation, customer nation and ship year."""
    pair = F.broadcast(t["nation"].filter(F.col("n_name").isin(nation_a, nation_b))
                       .select("n_nationkey", "n_name"))
    supp = (t["supplier"].select("s_suppkey", "s_nationkey")
            .join(pair.withColumnRenamed("n_nationkey", "sn_key").withColumnRenamed("n_name", "supp_nation"),
                  F.col("s_nationkey") == F.col("sn_key")))
    cust = (t["customer"].select("c_custkey", "c_nationkey")
            .join(pair.withColumnRenamed("n_nationkey", "cn_key").withColumnRenamed("n_name", "cust_nation"),
                  F.col("c_nationkey") == F.col("cn_key")))
    lines = (t["lineitem"]
             .filter(shipdate_range(t["lineitem"], datetime.date(1995, 1, 1), datetime.date(1996, 12, 31),
                                    upper_inclusive=True))
             .select("l_orderkey", "l_suppkey", F.year("l_shipdate").alias("l_year"), net_price().alias("volume")))
    orders = t["orders"].select("o_orderkey", "o_custkey").join(cust, F.col("o_custkey") == F.col("c_custkey"))
    return (
        lines.join(supp, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .filter(((F.col("supp_nation") == nation_a) & (F.col("cust_nation") == nation_b))
                | ((F.col("supp_nation") == nation_b) & (F.col("cust_nation") == nation_a)))
        .groupBy("supp_nation", "cust_nation", "l_year")
        .agg(F.sum("volume").alias("revenue"))
        .orderBy("supp_nation", "cust_nation", "l_year")
    )


def market_share(t, nation: str = "INDIA", region: str = "ASIA",
                 part_type: str = "SMALL PLATED COPPER") -> DataFrame:
    """Per order year of 1995-1996, the share of a part type's revenue from customers in the
    region that suppliers of ``nation`` earned."""
    parts = t["part"].filter(F.col("p_type") == part_type).select("p_partkey")
    customers = (t["customer"].select("c_custkey", "c_nationkey")
                 .join(_region_nations(t, region).select("n_nationkey"),
                       F.col("c_nationkey") == F.col("n_nationkey"), "left_semi"))
    orders = (t["orders"]
              .filter(F.col("o_orderdate").between(F.lit(datetime.date(1995, 1, 1)), F.lit(datetime.date(1996, 12, 31))))
              .select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("o_year"))
              .join(customers, F.col("o_custkey") == F.col("c_custkey")))
    supp_nation = F.broadcast(t["nation"].select(F.col("n_nationkey").alias("sn_key"), F.col("n_name").alias("supp_nation")))
    suppliers = (t["supplier"].select("s_suppkey", "s_nationkey")
                 .join(supp_nation, F.col("s_nationkey") == F.col("sn_key")))
    lines = (t["lineitem"].select("l_orderkey", "l_partkey", "l_suppkey", net_price().alias("volume"))
             .join(parts, F.col("l_partkey") == F.col("p_partkey")))
    joined = (lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
              .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey")))
    nation_volume = F.sum(F.when(F.col("supp_nation") == nation, F.col("volume")).otherwise(F.lit(Decimal("0"))))
    return (
        joined.groupBy("o_year")
        .agg(nation_volume.alias("nation_volume"), F.sum("volume").alias("total_volume"))
        .select("o_year", decimal_ratio(F.col("nation_volume"), F.col("total_volume")).alias("mkt_share"))
        .orderBy("o_year")
    )


def product_profit(t, name_part: str = "dim") -> DataFrame:
    """Profit on parts whose name contains ``name_part``, per supplier nation and order year."""
    parts = t["part"].filter(F.col("p_name").contains(name_part)).select("p_partkey")
    lines = (t["lineitem"].select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity", net_price().alias("net"))
             .join(parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi"))
    # partsupp is cut to the matching parts too, so neither large input of the composite-key
    # join carries rows that cannot match.
    offers = (t["partsupp"].select("ps_partkey", "ps_suppkey", "ps_supplycost")
              .join(parts, F.col("ps_partkey") == F.col("p_partkey"), "left_semi"))
    nations = F.broadcast(t["nation"].select("n_nationkey", F.col("n_name").alias("nation")))
    suppliers = t["supplier"].select("s_suppkey", "s_nationkey").join(nations, F.col("s_nationkey") == F.col("n_nationkey"))
    orders = t["orders"].select("o_orderkey", F.year("o_orderdate").alias("o_year"))
    return (
        lines.join(offers, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")))
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("nation", "o_year")
        .agg(F.sum(F.col("net") - F.col("ps_supplycost") * F.col("l_quantity")).alias("sum_profit"))
        .orderBy("nation", F.desc("o_year"))
    )


def returned_items(t, start: str = "1993-08-01") -> DataFrame:
    """The twenty customers who lost the most revenue to returned lines of orders placed in
    the quarter from ``start``."""
    orders = (t["orders"].filter(in_period(F.col("o_orderdate"), start, 3))
              .select("o_orderkey", "o_custkey"))
    lines = (t["lineitem"].filter(F.col("l_returnflag") == "R")
             .select("l_orderkey", net_price().alias("net")))
    # Revenue per customer key first: the shuffle carries one key and one sum instead of
    # seven wide customer columns. The customer key is unique, so this equals grouping by
    # all seven columns after the join.
    per_customer = (lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
                    .groupBy("o_custkey").agg(F.sum("net").alias("revenue")))
    customers = t["customer"].select("c_custkey", "c_name", "c_acctbal", "c_phone", "c_nationkey",
                                     "c_address", "c_comment")
    nations = F.broadcast(t["nation"].select("n_nationkey", "n_name"))
    return (
        per_customer.join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
        .groupBy("c_custkey", "c_name", "c_acctbal", "c_phone", "n_name", "c_address", "c_comment")
        .agg(F.sum("revenue").alias("revenue"))
        .select("c_custkey", "c_name", F.col("revenue").cast("decimal(38,4)").alias("revenue"), "c_acctbal",
                "n_name", "c_address", "c_phone", "c_comment")
        .orderBy(F.desc("revenue"), "c_custkey")
        .limit(20)
    )


def important_stock(t, nation: str = "MOZAMBIQUE", fraction: str | Decimal = "0.0001") -> DataFrame:
    """Parts whose stock value at the nation's suppliers exceeds ``fraction`` of that
    nation's total stock value."""
    suppliers = (t["supplier"].select("s_suppkey", "s_nationkey")
                 .join(_nation(t, nation), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi"))
    stock = (t["partsupp"].select("ps_partkey", "ps_suppkey",
                                  (F.col("ps_supplycost") * F.col("ps_availqty")).alias("stock_value"))
             .join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey"), "left_semi"))
    per_part = stock.groupBy("ps_partkey").agg(F.sum("stock_value").alias("value"))
    threshold = per_part.agg(F.sum("value") * dec(fraction)).scalar()
    return per_part.filter(F.col("value") > threshold).orderBy(F.desc("value"))


def ship_modes(t, modes: tuple[str, ...] = ("RAIL", "FOB"), start: str = "1997-01-01") -> DataFrame:
    """Late-received lines of two ship modes in one year, split into high-priority and
    other orders."""
    lines = (t["lineitem"]
             .filter(F.col("l_shipmode").isin(list(modes))
                     & in_period(F.col("l_receiptdate"), start, 12)
                     & (F.col("l_commitdate") < F.col("l_receiptdate"))
                     & (F.col("l_shipdate") < F.col("l_commitdate")))
             .select("l_orderkey", "l_shipmode"))
    orders = t["orders"].select("o_orderkey", "o_orderpriority")
    high = F.col("o_orderpriority").isin("1-URGENT", "2-HIGH")
    return (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_shipmode")
        .agg(F.count_if(high).alias("high_line_count"), F.count_if(~high).alias("low_line_count"))
        .orderBy("l_shipmode")
    )


def customer_distribution(t, words: tuple[str, str] = ("pending", "deposits")) -> DataFrame:
    """How many customers have each number of orders, not counting orders whose comment
    mentions the first word and later the second."""
    pattern = f"%{words[0]}%{words[1]}%"
    counted = (t["orders"].filter(F.col("o_comment").isNotNull() & ~F.col("o_comment").like(pattern))
               .groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n_orders")))
    return (
        t["customer"].select("c_custkey")
        .join(counted, F.col("c_custkey") == F.col("o_custkey"), "left")
        .select(F.coalesce(F.col("n_orders"), F.lit(0).cast("bigint")).alias("c_count"))
        .groupBy("c_count")
        .agg(F.count(F.lit(1)).alias("custdist"))
        .orderBy(F.desc("custdist"), F.desc("c_count"))
    )


def promotion_effect(t, start: str = "1996-12-01") -> DataFrame:
    """Percentage of one month's shipped revenue that came from promotional parts."""
    lines = (t["lineitem"].filter(ship_period(t["lineitem"], start, 1))
             .select("l_partkey", net_price().alias("net")))
    parts = t["part"].select("p_partkey", "p_type")
    promo = F.sum(F.when(F.col("p_type").startswith("PROMO"), F.col("net")).otherwise(F.lit(Decimal("0"))))
    return (
        lines.join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .agg(promo.alias("promo"), F.sum("net").alias("total"))
        .select(decimal_ratio(F.lit(100) * F.col("promo"), F.col("total")).alias("promo_revenue"))
    )


def _supplier_revenue(t, start: str) -> DataFrame:
    # The explicit non-NULL supplier filter (the column is never NULL) keeps this subplan
    # identical wherever it is used, so Spark reuses its shuffle.
    return (t["lineitem"].filter(ship_period(t["lineitem"], start, 3) & F.col("l_suppkey").isNotNull())
            .groupBy(F.col("l_suppkey").alias("supplier_no"))
            .agg(F.sum(net_price()).alias("total_revenue")))


def top_supplier(t, start: str = "1997-07-01") -> DataFrame:
    """Suppliers with the greatest shipped revenue in the quarter from ``start``, all of
    them when tied.

    The greatest total is a one-row aggregate of the per-supplier totals, joined back on
    equality (a broadcast equi-join, not a cross join); both sides share the per-supplier
    aggregation, which Spark computes once and reuses.
    """
    revenue = _supplier_revenue(t, start)
    best = F.broadcast(revenue.agg(F.max("total_revenue").alias("best_revenue")))
    return (
        revenue.join(best, F.col("total_revenue") == F.col("best_revenue"))
        .join(t["supplier"].select("s_suppkey", "s_name", "s_address", "s_phone"),
              F.col("supplier_no") == F.col("s_suppkey"))
        .select("s_suppkey", "s_name", "s_address", "s_phone", "total_revenue")
        .orderBy("s_suppkey")
    )


def part_suppliers(t, brand: str = "Brand#34", type_prefix: str = "LARGE BRUSHED",
                   sizes: tuple[int, ...] = (48, 19, 12, 4, 41, 7, 21, 39)) -> DataFrame:
    """Distinct suppliers per brand, type and size, leaving out one brand, one type prefix
    and suppliers with customer complaints."""
    parts = (t["part"].filter((F.col("p_brand") != brand) & ~F.col("p_type").startswith(type_prefix)
                              & F.col("p_size").isin(list(sizes)))
             .select("p_partkey", "p_brand", "p_type", "p_size"))
    complained = t["supplier"].filter(F.col("s_comment").like("%Customer%Complaints%")).select("s_suppkey")
    return (
        t["partsupp"].select("ps_partkey", "ps_suppkey")
        .join(parts, F.col("ps_partkey") == F.col("p_partkey"))
        .join(complained, F.col("ps_suppkey") == F.col("s_suppkey"), "left_anti")
        .groupBy("p_brand", "p_type", "p_size")
        .agg(F.count_distinct("ps_suppkey").alias("supplier_cnt"))
        .orderBy(F.desc("supplier_cnt"), "p_brand", "p_type", "p_size")
    )


def small_quantity_revenue(t, brand: str = "Brand#44", container: str = "WRAP PKG") -> DataFrame:
    """Average yearly revenue lost without the small orders (below a fifth of the part's
    mean quantity) of one brand and container."""
    parts = (t["part"].filter((F.col("p_brand") == brand) & (F.col("p_container") == container))
             .select("p_partkey"))
    lines = (t["lineitem"].select("l_partkey", "l_quantity", "l_extendedprice")
             .join(parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi"))
    per_part = lines.groupBy(F.col("l_partkey").alias("mean_partkey")).agg(
        F.sum("l_quantity").alias("qty_sum"), F.count(F.lit(1)).alias("qty_n"))
    # quantity < 0.2 * (qty_sum / qty_n), compared without rounding the mean.
    small = F.col("l_quantity") * F.lit(5) * F.col("qty_n") < F.col("qty_sum")
    return (
        lines.join(per_part, F.col("l_partkey") == F.col("mean_partkey"))
        .filter(small)
        .agg(F.sum("l_extendedprice").alias("total"))
        .select((F.col("total") / dec("7.0")).cast("decimal(38,6)").alias("avg_yearly"))
    )


def large_orders(t, quantity: int = 314) -> DataFrame:
    """Orders whose lines add up to more than ``quantity`` units, with their customer; the
    100 most expensive."""
    totals = (t["lineitem"].groupBy(F.col("l_orderkey").alias("big_orderkey"))
              .agg(F.sum("l_quantity").alias("order_qty"))
              .filter(F.col("order_qty") > F.lit(quantity)))
    orders = t["orders"].select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    customers = t["customer"].select("c_custkey", "c_name")
    return (
        orders.join(totals, F.col("o_orderkey") == F.col("big_orderkey"))
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .groupBy("c_name", "c_custkey", "o_orderkey", "o_orderdate", "o_totalprice")
        .agg(F.sum("order_qty").cast("decimal(25,2)").alias("sum_qty"))
        .orderBy(F.desc("o_totalprice"), "o_orderdate", "o_orderkey")
        .limit(100)
    )


# Container lists and size limits of the three bands of the discounted-revenue report.
BAND_CONTAINERS = (
    ("SM CASE", "SM BOX", "SM PACK", "SM PKG"),
    ("MED BAG", "MED BOX", "MED PKG", "MED PACK"),
    ("LG CASE", "LG BOX", "LG PACK", "LG PKG"),
)
BAND_MAX_SIZE = (5, 10, 15)


def discounted_revenue(t, brands: tuple[str, str, str] = ("Brand#52", "Brand#11", "Brand#51"),
                       quantities: tuple[int, int, int] = (4, 18, 29)) -> DataFrame:
    """Revenue of air-shipped, hand-delivered lines in three brand, container, size and
    quantity bands."""
    lines = (t["lineitem"]
             .filter(F.col("l_shipmode").isin("AIR", "AIR REG")
                     & (F.col("l_shipinstruct") == "DELIVER IN PERSON"))
             .select("l_partkey", "l_quantity", net_price().alias("net")))
    parts = t["part"].select("p_partkey", "p_brand", "p_container", "p_size")

    def band(i: int) -> tuple[Column, Column]:
        part_ok = ((F.col("p_brand") == brands[i]) & F.col("p_container").isin(list(BAND_CONTAINERS[i]))
                   & F.col("p_size").between(1, BAND_MAX_SIZE[i]))
        qty_ok = F.col("l_quantity").between(F.lit(quantities[i]), F.lit(quantities[i] + 10))
        return part_ok, qty_ok

    bands = [band(i) for i in range(3)]
    any_part = bands[0][0] | bands[1][0] | bands[2][0]
    any_band = (bands[0][0] & bands[0][1]) | (bands[1][0] & bands[1][1]) | (bands[2][0] & bands[2][1])
    return (
        lines.join(parts.filter(any_part), F.col("l_partkey") == F.col("p_partkey"))
        .filter(any_band)
        .agg(F.sum("net").alias("revenue"))
    )


def excess_stock(t, name_prefix: str = "green", start: str = "1993-01-01", nation: str = "ALGERIA") -> DataFrame:
    """The nation's suppliers that stock more than half of what they shipped in one year of
    some part whose name starts with ``name_prefix``."""
    parts = t["part"].filter(F.col("p_name").startswith(name_prefix)).select("p_partkey")
    suppliers = (t["supplier"].select("s_suppkey", "s_name", "s_address", "s_nationkey")
                 .join(_nation(t, nation), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi"))
    supplier_keys = suppliers.select(F.col("s_suppkey").alias("key_suppkey"))
    shipped = (t["lineitem"].filter(ship_period(t["lineitem"], start, 12))
               .select("l_partkey", "l_suppkey", "l_quantity")
               .join(parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi")
               .join(supplier_keys, F.col("l_suppkey") == F.col("key_suppkey"), "left_semi")
               .groupBy("l_partkey", "l_suppkey").agg(F.sum("l_quantity").alias("shipped_qty")))
    qualifying = (t["partsupp"].select("ps_partkey", "ps_suppkey", "ps_availqty")
                  .join(parts, F.col("ps_partkey") == F.col("p_partkey"), "left_semi")
                  .join(shipped, (F.col("ps_partkey") == F.col("l_partkey"))
                        & (F.col("ps_suppkey") == F.col("l_suppkey")))
                  .filter(F.col("ps_availqty") > dec("0.5") * F.col("shipped_qty"))
                  .select("ps_suppkey"))
    return (
        suppliers.join(qualifying, F.col("s_suppkey") == F.col("ps_suppkey"), "left_semi")
        .select("s_name", "s_address")
        .orderBy("s_name")
    )


def waiting_suppliers(t, nation: str = "EGYPT") -> DataFrame:
    """Suppliers of the nation that were the only late supplier on finished orders shared
    with other suppliers, counted by late lines; top 100.

    Instead of the two correlated self-joins on the order key, one aggregation per order
    records the least and greatest supplier and the least and greatest late supplier. A
    late line qualifies when the order has two different suppliers and its own supplier is
    the only late one. Both are partial aggregates, so no order's lines are gathered whole.
    """
    late = F.col("l_receiptdate") > F.col("l_commitdate")
    per_order = (t["lineitem"]
                 .select("l_orderkey", "l_suppkey", late.alias("is_late"))
                 .groupBy(F.col("l_orderkey").alias("agg_orderkey"))
                 .agg(F.min("l_suppkey").alias("min_supp"), F.max("l_suppkey").alias("max_supp"),
                      F.min(F.when(F.col("is_late"), F.col("l_suppkey"))).alias("min_late"),
                      F.max(F.when(F.col("is_late"), F.col("l_suppkey"))).alias("max_late")))
    suppliers = (t["supplier"].select("s_suppkey", "s_name", "s_nationkey")
                 .join(_nation(t, nation), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi"))
    finished = t["orders"].filter(F.col("o_orderstatus") == "F").select("o_orderkey")
    candidates = (t["lineitem"].filter(late).select("l_orderkey", "l_suppkey")
                  .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
                  .join(finished, F.col("l_orderkey") == F.col("o_orderkey")))
    return (
        candidates.join(per_order, F.col("l_orderkey") == F.col("agg_orderkey"))
        .filter((F.col("min_supp") != F.col("max_supp"))
                & (F.col("min_late") == F.col("l_suppkey")) & (F.col("max_late") == F.col("l_suppkey")))
        .groupBy("s_name")
        .agg(F.count(F.lit(1)).alias("numwait"))
        .orderBy(F.desc("numwait"), "s_name")
        .limit(100)
    )


def sales_opportunity(t, codes: tuple[str, ...] = ("20", "40", "22", "30", "39", "42", "21")) -> DataFrame:
    """Customers in the listed phone country codes with no orders and a balance above the
    mean positive balance of those codes, counted and summed per code."""
    customers = (t["customer"].select(F.substring("c_phone", 1, 2).alias("cntrycode"), "c_custkey", "c_acctbal")
                 .filter(F.col("cntrycode").isin(list(codes))))
    positive = customers.filter(F.col("c_acctbal") > dec("0.00"))
    # Compare with the exact mean: balance * n > sum, never a rounded average. Sum and count
    # come from one scalar subquery (one aggregate over the customers).
    stats = positive.agg(F.struct(F.sum("c_acctbal").alias("total"), F.count(F.lit(1)).alias("n"))).scalar()
    orders = t["orders"].select("o_custkey")
    return (
        customers.filter(F.col("c_acctbal") * stats.getField("n") > stats.getField("total"))
        .join(orders, F.col("c_custkey") == F.col("o_custkey"), "left_anti")
        .groupBy("cntrycode")
        .agg(F.count(F.lit(1)).alias("numcust"), F.sum("c_acctbal").alias("totacctbal"))
        .orderBy("cntrycode")
    )


# The suite's reports in order, each with its default parameters.
REPORTS = [
    ("q01_pricing_summary", pricing_summary),
    ("q02_min_cost_supplier", min_cost_supplier),
    ("q03_shipping_priority", shipping_priority),
    ("q04_order_priority", order_priority),
    ("q05_local_supplier_volume", local_supplier_volume),
    ("q06_revenue_change", revenue_change),
    ("q07_volume_shipping", volume_shipping),
    ("q08_market_share", market_share),
    ("q09_product_profit", product_profit),
    ("q10_returned_items", returned_items),
    ("q11_important_stock", important_stock),
    ("q12_ship_modes", ship_modes),
    ("q13_customer_distribution", customer_distribution),
    ("q14_promotion_effect", promotion_effect),
    ("q15_top_supplier", top_supplier),
    ("q16_part_suppliers", part_suppliers),
    ("q17_small_quantity_revenue", small_quantity_revenue),
    ("q18_large_orders", large_orders),
    ("q19_discounted_revenue", discounted_revenue),
    ("q20_excess_stock", excess_stock),
    ("q21_waiting_suppliers", waiting_suppliers),
    ("q22_sales_opportunity", sales_opportunity),
]


def report_row_counts(t) -> DataFrame:
    """How many rows each of the 22 reports returns with its default parameters, after its
    row limit; one row per report. All counts are computed in one Spark job."""
    counts = [
        report(t).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("query_name"), "row_count")
        for name, report in REPORTS
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
