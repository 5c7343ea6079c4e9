"""Hand-written warehouse cases: ties, thresholds, empty inputs and bands, on tiny tables
built here."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from quarry.plans import warehouse
from quarry.schemas import WAREHOUSE_TABLES, warehouse_schema
from quarry.sources.tables import Tables

D = Decimal
DAY = datetime.date


def line(orderkey, partkey, suppkey, linenumber, qty="10", price="100.00", disc="0.05", tax="0.01",
         flag="N", status="O", ship=DAY(1995, 6, 1), commit=DAY(1995, 6, 10), receipt=DAY(1995, 6, 5),
         instruct="NONE", mode="TRUCK"):
    return (orderkey, partkey, suppkey, linenumber, D(qty), D(price), D(disc), D(tax), flag, status,
            ship, commit, receipt, instruct, mode, "c")


def _nullable(schema):
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def build(spark, **rows):
    base = {
        "region": [(0, "ASIA", "c"), (1, "EUROPE", "c")],
        "nation": [(0, "JAPAN", 0, "c"), (1, "INDIA", 0, "c"), (2, "FRANCE", 1, "c")],
        "part": [(1, "green red", "Manufacturer#1", "Brand#44", "SMALL BRUSHED STEEL", 30, "WRAP PKG", D("1.00"), "c"),
                 (2, "blue", "Manufacturer#1", "Brand#11", "PROMO PLATED TIN", 5, "SM CASE", D("1.00"), "c")],
        "supplier": [(1, "S1", "a1", 0, "10-1", D("5.00"), "ok"), (2, "S2", "a2", 1, "11-1", D("6.00"), "ok"),
                     (3, "S3", "a3", 2, "12-1", D("7.00"), "Customer x Complaints")],
        "partsupp": [(1, 1, 100, D("2.00"), "c"), (1, 2, 100, D("2.00"), "c"), (1, 3, 100, D("1.00"), "c"),
                     (2, 1, 5, D("3.00"), "c")],
        "customer": [(1, "C1", "ad", 0, "20-111", D("100.00"), "AUTOMOBILE", "c"),
                     (2, "C2", "ad", 1, "20-222", D("0.00"), "AUTOMOBILE", "c"),
                     (3, "C3", "ad", 1, "20-333", D("-5.00"), "BUILDING", "c"),
                     (4, "C4", "ad", 0, "20-444", D("300.00"), "BUILDING", "c")],
        "orders": [(10, 1, "F", D("10.00"), DAY(1995, 1, 5), "1-URGENT", "k", 0, "pending deposits"),
                   (11, 1, "F", D("20.00"), DAY(1995, 2, 5), "2-HIGH", "k", 0, "ok"),
                   (12, 4, "O", D("30.00"), DAY(1995, 2, 6), "3-MEDIUM", "k", 0, "ok")],
        "lineitem": [],
    }
    base.update(rows)
    return Tables({name: spark.createDataFrame(base[name], _nullable(warehouse_schema(name)))
                   for name in WAREHOUSE_TABLES})


def test_min_cost_ties_within_region(spark):
    t = build(spark)
    got = [(r.s_name, r.p_partkey) for r in warehouse.min_cost_supplier(t).collect()]
    # S3 is cheaper but outside ASIA; S1 and S2 tie at the region's minimum.
    assert sorted(got) == [("S1", 1), ("S2", 1)]


def test_order_priority_counts_order_once(spark):
    late = dict(commit=DAY(1995, 6, 1), receipt=DAY(1995, 6, 9))
    t = build(spark, lineitem=[line(10, 1, 1, 1, **late), line(10, 1, 2, 2, **late), line(11, 1, 1, 1)])
    assert [tuple(r) for r in warehouse.order_priority(t).collect()] == [("1-URGENT", 1)]


def test_revenue_change_bounds_and_empty(spark):
    ship = DAY(1994, 3, 1)
    lines = [line(10, 1, 1, i, qty=q, disc=d, ship=ship)
             for i, (d, q) in enumerate([("0.04", "23"), ("0.05", "23"), ("0.07", "23"), ("0.08", "23"),
                                         ("0.06", "24")])]
    t = build(spark, lineitem=lines)
    assert warehouse.revenue_change(t).first().revenue == D("12.0000")
    assert warehouse.revenue_change(build(spark)).first().revenue is None


def test_customer_distribution_zero_bucket(spark):
    t = build(spark)
    got = {r.c_count: r.custdist for r in warehouse.customer_distribution(t).collect()}
    # C1 has one counted order (the other mentions pending ... deposits); C4 one; C2, C3 none.
    assert got == {0: 2, 1: 2}
    assert sum(got.values()) == 4


def test_top_supplier_keeps_ties(spark):
    ship = DAY(1997, 8, 1)
    t = build(spark, lineitem=[line(10, 1, 1, 1, ship=ship), line(11, 1, 2, 1, ship=ship), line(12, 1, 3, 1, qty="1", price="1.00", ship=ship)])
    assert [r.s_suppkey for r in warehouse.top_supplier(t).collect()] == [1, 2]


def test_small_quantity_threshold_excluded(spark):
    # Mean quantity of part 1 is 10; 0.2 * 10 = 2: quantity 2 is out, 1 is in.
    lines = [line(10, 1, 1, 1, qty="1", price="70.00"), line(10, 1, 1, 2, qty="2"), line(10, 1, 1, 3, qty="27")]
    t = build(spark, lineitem=lines)
    assert warehouse.small_quantity_revenue(t).first().avg_yearly == D("10.000000")


def test_large_orders_threshold_excluded(spark):
    t = build(spark, lineitem=[line(10, 1, 1, 1, qty="314"), line(11, 1, 1, 1, qty="300"), line(11, 1, 1, 2, qty="15")])
    assert [(r.o_orderkey, r.sum_qty) for r in warehouse.large_orders(t).collect()] == [(11, D("315.00"))]


@pytest.mark.parametrize("qty,counted", [("4", True), ("14", True), ("15", False)])
def test_discounted_revenue_band_edges(spark, qty, counted):
    t = build(spark, lineitem=[line(10, 2, 1, 1, qty=qty, instruct="DELIVER IN PERSON", mode="AIR"),
                               line(10, 2, 1, 2, qty="4", instruct="DELIVER IN PERSON", mode="REG AIR")])
    got = warehouse.discounted_revenue(t, brands=("Brand#11", "Brand#0", "Brand#0")).first().revenue
    assert (got is not None) == counted


def test_excess_stock_needs_shipments_above_half(spark):
    ship = DAY(1993, 5, 1)
    ps = [(1, 1, 100, D("2.00"), "c"), (1, 2, 100, D("2.00"), "c"), (1, 3, 101, D("2.00"), "c")]
    t = build(spark, partsupp=ps, lineitem=[line(10, 1, 2, 1, qty="200", ship=ship), line(11, 1, 3, 1, qty="200", ship=ship)],
              supplier=[(1, "S1", "a1", 0, "10-1", D("5.00"), "ok"), (2, "S2", "a2", 0, "11-1", D("6.00"), "ok"),
                        (3, "S3", "a3", 0, "12-1", D("7.00"), "ok")])
    # S1 has stock but no shipments; S2 stock is exactly half; S3 is above half.
    assert [r.s_name for r in warehouse.excess_stock(t, nation="JAPAN").collect()] == ["S3"]


def test_waiting_suppliers_cases(spark):
    late = dict(commit=DAY(1995, 6, 1), receipt=DAY(1995, 6, 9))
    lines = [
        line(10, 1, 1, 1, **late), line(10, 1, 1, 2, **late), line(10, 1, 2, 3),   # S1 sole late: 2 lines
        line(11, 1, 1, 1, **late), line(11, 1, 2, 2, **late),                     # two late suppliers
    ]
    t = build(spark, lineitem=lines, orders=[
        (10, 1, "F", D("1.00"), DAY(1995, 1, 5), "1-URGENT", "k", 0, "ok"),
        (11, 1, "F", D("1.00"), DAY(1995, 1, 5), "1-URGENT", "k", 0, "ok"),
        (12, 1, "F", D("1.00"), DAY(1995, 1, 5), "1-URGENT", "k", 0, "ok")])
    t2 = build(spark, lineitem=lines + [line(12, 1, 1, 1, **late)], orders=t["orders"].collect())
    assert [tuple(r) for r in warehouse.waiting_suppliers(t, nation="JAPAN").collect()] == [("S1", 2)]
    assert [tuple(r) for r in warehouse.waiting_suppliers(t2, nation="JAPAN").collect()] == [("S1", 2)]


def test_sales_opportunity_mean_of_positive_balances(spark):
    # Positive balances 100 and 300 (mean 200); C4 (300) has an order, so nobody qualifies
    # until an orderless rich customer is added.
    t = build(spark)
    assert warehouse.sales_opportunity(t, codes=("20",)).collect() == []
    rich = (5, "C5", "ad", 0, "20-555", D("250.00"), "BUILDING", "c")
    customers = [tuple(r) for r in t["customer"].collect()] + [rich]
    t2 = build(spark, customer=customers)
    assert [tuple(r) for r in warehouse.sales_opportunity(t2, codes=("20",)).collect()] == [("20", 1, D("250.00"))]


def test_one_row_reports_on_empty_input(spark):
    t = build(spark)
    counts = {r.query_name: r.row_count for r in warehouse.report_row_counts(t).collect()}
    for name in ("q06_revenue_change", "q14_promotion_effect", "q17_small_quantity_revenue", "q19_discounted_revenue"):
        assert counts[name] == 1


def test_market_share_zero_and_null_years(spark):
    # Part 3 is the part type; customer C1 is in ASIA (JAPAN). 1995: only S3 (FRANCE) sells,
    # so INDIA's share is 0. 1996: the only line has zero net (discount 1), so the share is NULL.
    parts = [(3, "x", "Manufacturer#1", "Brand#1", "SMALL PLATED COPPER", 1, "SM CASE", D("1.00"), "c")]
    orders = [(20, 1, "F", D("1.00"), DAY(1995, 3, 1), "1-URGENT", "k", 0, "c"),
              (21, 1, "F", D("1.00"), DAY(1996, 3, 1), "1-URGENT", "k", 0, "c")]
    lines = [line(20, 3, 3, 1), line(21, 3, 2, 1, disc="1.00")]
    t = build(spark, part=parts, orders=orders, lineitem=lines)
    got = {r.o_year: r.mkt_share for r in warehouse.market_share(t).collect()}
    assert got == {1995: D("0.000000"), 1996: None}


def test_ship_modes_order_of_dates_and_null_mode(spark):
    received = dict(ship=DAY(1997, 3, 1), commit=DAY(1997, 3, 5), receipt=DAY(1997, 3, 9))
    lines = [line(10, 1, 1, 1, mode="RAIL", **received),                                   # urgent order: high
             line(12, 1, 1, 1, mode="FOB", **received),                                    # medium order: low
             line(10, 1, 1, 2, mode="RAIL", ship=DAY(1997, 3, 6), commit=DAY(1997, 3, 5),  # shipped after commit
                  receipt=DAY(1997, 3, 9)),
             line(10, 1, 1, 3, mode="RAIL", ship=DAY(1997, 3, 1), commit=DAY(1997, 3, 9),  # received on commit day
                  receipt=DAY(1997, 3, 9))]
    schema_rows = [tuple(r) for r in build(spark, lineitem=lines)["lineitem"].collect()]
    schema_rows.append(line(10, 1, 1, 4, **received)[:14] + (None, "c"))                  # NULL mode
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in warehouse_schema("lineitem").fields])
    t = build(spark)
    t = Tables({**{n: t[n] for n in ("region", "nation", "part", "supplier", "partsupp", "customer", "orders")},
                "lineitem": spark.createDataFrame(schema_rows, nullable)})
    got = [tuple(r) for r in warehouse.ship_modes(t).collect()]
    assert got == [("FOB", 0, 1), ("RAIL", 1, 0)]


def test_part_suppliers_distinct_and_complaints(spark):
    parts = [(1, "p", "Manufacturer#1", "Brand#1", "SMALL TIN", 4, "SM CASE", D("1.00"), "c"),
             (2, "p", "Manufacturer#1", "Brand#1", "SMALL TIN", 4, "SM CASE", D("1.00"), "c"),
             (3, "p", "Manufacturer#1", "Brand#34", "SMALL TIN", 4, "SM CASE", D("1.00"), "c")]
    # S1 offers both parts of the group (counted once); S3 has complaints; part 3 is the
    # excluded brand.
    ps = [(1, 1, 1, D("1.00"), "c"), (2, 1, 1, D("1.00"), "c"), (1, 3, 1, D("1.00"), "c"), (3, 2, 1, D("1.00"), "c")]
    t = build(spark, part=parts, partsupp=ps)
    assert [tuple(r) for r in warehouse.part_suppliers(t).collect()] == [("Brand#1", "SMALL TIN", 4, 1)]


def test_important_stock_threshold_excluded(spark):
    # JAPAN's suppliers: S1 only. Stock values 100 (part 1) and 300 (part 2); total 400.
    ps = [(1, 1, 100, D("1.00"), "c"), (2, 1, 100, D("3.00"), "c"), (1, 2, 999, D("9.00"), "c")]
    t = build(spark, partsupp=ps)
    # A fraction of 0.25 puts part 1 exactly at the threshold (100): it is left out.
    got = [tuple(r) for r in warehouse.important_stock(t, nation="JAPAN", fraction="0.25").collect()]
    assert got == [(2, D("300.00"))]


def test_local_supplier_volume_needs_same_nation(spark):
    day = DAY(1994, 6, 1)
    orders = [(30, 1, "F", D("1.00"), day, "1-URGENT", "k", 0, "c"),   # C1 is in JAPAN
              (31, 2, "F", D("1.00"), day, "1-URGENT", "k", 0, "c")]   # C2 is in INDIA
    lines = [line(30, 1, 1, 1), line(30, 1, 2, 2), line(31, 1, 2, 1), line(31, 1, 1, 2)]
    t = build(spark, orders=orders, lineitem=lines)
    got = {r.n_name: r.revenue for r in warehouse.local_supplier_volume(t, region="ASIA").collect()}
    # Only lines whose supplier shares the customer's nation count: S1 for C1, S2 for C2.
    assert got == {"JAPAN": D("95.0000"), "INDIA": D("95.0000")}


def test_volume_shipping_both_directions_by_ship_year(spark):
    orders = [(40, 1, "F", D("1.00"), DAY(1995, 1, 5), "1-URGENT", "k", 0, "c"),   # C1 in JAPAN
              (41, 2, "F", D("1.00"), DAY(1995, 1, 5), "1-URGENT", "k", 0, "c")]   # C2 in INDIA
    lines = [line(40, 1, 2, 1, ship=DAY(1996, 2, 1)),    # INDIA -> JAPAN, 1996
             line(41, 1, 1, 1, ship=DAY(1995, 2, 1)),    # JAPAN -> INDIA, 1995
             line(41, 1, 2, 2, ship=DAY(1995, 2, 1)),    # INDIA -> INDIA: not a pair
             line(40, 1, 2, 2, ship=DAY(1997, 1, 1))]    # outside the years
    t = build(spark, orders=orders, lineitem=lines)
    got = [tuple(r) for r in warehouse.volume_shipping(t).collect()]
    assert got == [("INDIA", "JAPAN", 1996, D("95.0000")), ("JAPAN", "INDIA", 1995, D("95.0000"))]


def test_promotion_effect_share(spark):
    ship = DAY(1996, 12, 10)
    t = build(spark, lineitem=[line(10, 2, 1, 1, ship=ship), line(10, 1, 1, 2, ship=ship, price="300.00")])
    # Part 2 is a PROMO type: 95 of 95 + 285 net.
    assert warehouse.promotion_effect(t).first().promo_revenue == D("25.000000")


def test_shipping_priority_exact_segment_and_dates(spark):
    customers = [(1, "C1", "ad", 0, "20-111", D("1.00"), "AUTOMOBILE", "c"),
                 (2, "C2", "ad", 0, "20-222", D("1.00"), "automobile", "c"),
                 (3, "C3", "ad", 0, "20-333", D("1.00"), "AUTOMOBILE ", "c")]
    before, after = DAY(1995, 3, 1), DAY(1995, 3, 20)
    orders = [(50, 1, "O", D("1.00"), before, "1-URGENT", "k", 0, "c"),
              (51, 2, "O", D("1.00"), before, "1-URGENT", "k", 0, "c"),
              (52, 3, "O", D("1.00"), before, "1-URGENT", "k", 0, "c"),
              (53, 1, "O", D("1.00"), DAY(1995, 3, 13), "1-URGENT", "k", 0, "c")]
    lines = [line(50, 1, 1, 1, ship=after), line(50, 1, 1, 2, ship=DAY(1995, 3, 13)),
             line(51, 1, 1, 1, ship=after), line(52, 1, 1, 1, ship=after), line(53, 1, 1, 1, ship=after)]
    t = build(spark, customer=customers, orders=orders, lineitem=lines)
    got = [tuple(r) for r in warehouse.shipping_priority(t).collect()]
    # Only order 50 qualifies (exact segment, ordered before and shipped after the date),
    # and only its line shipped after the date counts.
    assert got == [(50, D("95.0000"), before, 0)]


def test_product_profit_counts_repeated_offer_twice(spark):
    parts = [(1, "dim green", "Manufacturer#1", "Brand#44", "SMALL BRUSHED STEEL", 30, "WRAP PKG", D("1.00"), "c")]
    ps = [(1, 1, 100, D("2.00"), "c"), (1, 1, 100, D("2.00"), "c")]
    t = build(spark, part=parts, partsupp=ps, lineitem=[line(10, 1, 1, 1)])
    got = [tuple(r) for r in warehouse.product_profit(t).collect()]
    # net 95 - cost 2 * qty 10 = 75 per offer row, and the pair is offered twice.
    assert got == [("JAPAN", 1995, D("150.0000"))]


def test_returned_items_only_returned_lines_of_the_quarter(spark):
    customers = [(1, "C1", "ad", 0, None, D("1.00"), "AUTOMOBILE", "c")]
    orders = [(60, 1, "F", D("1.00"), DAY(1993, 9, 1), "1-URGENT", "k", 0, "c"),
              (61, 1, "F", D("1.00"), DAY(1993, 11, 1), "1-URGENT", "k", 0, "c")]
    lines = [line(60, 1, 1, 1, flag="R"), line(60, 1, 1, 2, flag="A"), line(61, 1, 1, 1, flag="R")]
    t = build(spark, customer=customers, orders=orders, lineitem=lines)
    got = [(r.c_custkey, r.revenue, r.c_phone, r.n_name) for r in warehouse.returned_items(t).collect()]
    assert got == [(1, D("95.0000"), None, "JAPAN")]
