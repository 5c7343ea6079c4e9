"""Lineitem quarantine and the month-partitioned copy."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.plans import analytics_sql
from quarry.plans.lineitem import (
    LINEITEM_COLUMNS,
    label_lineitem,
    quarantine_lineitem,
    rows_per_ship_month,
    write_partitioned_by_ship_month,
)
from quarry.sources.tables import TableFolder, Tables
from tests.conftest import data_root
from tests.helpers import assert_same_rows
from tests.test_warehouse_cases import build, line


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_sql_and_keeps_every_row(spark, scale, tmp_path):
    import duckdb
    folder = os.path.join(data_root(), scale)
    t = TableFolder(spark, folder)
    quarantined = quarantine_lineitem(spark, t, str(tmp_path / "q"), namespace=f"q_{scale.replace('.', '_')}")
    published = spark.table(f"q_{scale.replace('.', '_')}.lineitem")
    con = duckdb.connect()
    for name in ("wh_lineitem", "wh_orders", "partsupp"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    expected = con.sql(analytics_sql.LINEITEM_QUARANTINE_SQL).fetchall()
    assert expected
    assert_same_rows(quarantined.collect(), expected)
    everything = published.select(*LINEITEM_COLUMNS).unionByName(quarantined.select(*LINEITEM_COLUMNS))
    assert_same_rows(everything.collect(), t["lineitem"].collect())


def test_quarantine_first_rule_wins(spark, tmp_path):
    lines = {
        "good": [line(10, 1, 1, 1)],
        "null_column": [line(99, 1, 1, 1, mode=None)],
        "too_long": [line(99, 1, 1, 2, mode="ELEVENCHARS")],
        "orphan_order": [line(99, 9, 9, 3)],
        "orphan_partsupp": [line(10, 9, 9, 2, qty="1"), line(10, 9, 9, 2, qty="2")],
        "key_conflict": [line(12, 1, 1, 1, qty="1"), line(12, 1, 1, 1, qty="2"), line(12, 1, 1, 1, qty="2")],
        "repeated_row": [line(10, 1, 2, 5)] * 3,
    }
    t = build(spark, lineitem=[x for rows in lines.values() for x in rows])
    shuffled = Tables({name: t[name].repartition(5) for name in ("lineitem", "orders", "partsupp")})
    quarantined = quarantine_lineitem(spark, shuffled, str(tmp_path), namespace="q_rules")
    assert Counter(r.reason for r in quarantined.collect()) == {
        "null_column": 1, "too_long": 1, "orphan_order": 1, "orphan_partsupp": 2, "key_conflict": 3, "repeated_row": 2}
    assert spark.table("q_rules.lineitem").columns == LINEITEM_COLUMNS
    assert_same_rows(spark.table("q_rules.lineitem").collect(), lines["good"] + lines["repeated_row"][:1])


def test_whole_rows_are_shuffled_twice(spark, folder, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        label_lineitem(TableFolder(spark, folder)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The other two shuffles are those of the order keys and the partsupp keys.
    assert capsys.readouterr().out.count("Exchange hashpartitioning(") == 4


def test_partitioned_write_round_trip_and_rerun(spark, folder, tmp_path):
    t = TableFolder(spark, folder)
    path = str(tmp_path / "by_month")
    write_partitioned_by_ship_month(t, path)
    write_partitioned_by_ship_month(t, path)
    back = spark.read.parquet(path).select(*LINEITEM_COLUMNS)
    assert_same_rows(back.collect(), t["lineitem"].collect())
    counts = rows_per_ship_month(spark, path)
    assert counts.agg(F.sum("rows")).first()[0] == t["lineitem"].count()
    pruned = spark.read.parquet(path).filter("ship_year = 1995 AND ship_month = 3")
    assert "PartitionFilters: [isnotnull(ship_year" in pruned._jdf.queryExecution().executedPlan().toString()


SHIP_BOUNDED = ["q01_pricing_summary", "q03_shipping_priority", "q06_revenue_change", "q07_volume_shipping",
                "q14_promotion_effect", "q15_top_supplier", "q20_excess_stock"]


def test_reports_prune_ship_month_partitions(spark, folder, tmp_path):
    from quarry.plans import warehouse

    t = TableFolder(spark, folder)
    path = str(tmp_path / "by_month_reports")
    write_partitioned_by_ship_month(t, path)
    frames = {name: t[name] for name in ("wh_region", "wh_nation", "wh_part", "wh_supplier", "partsupp",
                                         "wh_customer", "wh_orders")}
    frames["wh_lineitem"] = spark.read.parquet(path)
    partitioned = Tables(frames)
    reports = dict(warehouse.REPORTS)
    for name in SHIP_BOUNDED:
        plain = reports[name](t)
        pruned = reports[name](partitioned)
        assert_same_rows(pruned.collect(), plain.collect())
        plan = pruned._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(ship_year" in plan or "PartitionFilters: [(" in plan, name
