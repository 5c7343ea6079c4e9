"""Publishing the consistent part of the warehouse, and the sales mart built from it."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.operators.integrity import total_violations, warehouse_integrity
from quarry.plans.publish import OUTCOMES, judge_rows, publish_consistent, published_tables
from quarry.plans.quality_sql import CONSISTENT_PUBLISH_SQL, SALES_MART_SQL
from quarry.plans.sales_mart import build_sales_mart
from quarry.schemas import WAREHOUSE_TABLES
from quarry.sources.tables import TableFolder, Tables
from tests.conftest import data_root
from tests.helpers import assert_same_rows
from tests.test_warehouse_cases import DAY, D, build, line


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_published_tables_keep_every_rule(spark, tmp_path, scale):
    folder = os.path.join(data_root(), scale)
    con = duckdb.connect()
    for name in os.listdir(folder):
        con.execute(f"CREATE VIEW {name.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{folder}/{name}')")
    t = TableFolder(spark, folder)
    counts = publish_consistent(spark, t, "publish_test", str(tmp_path)).collect()
    assert len(counts) == len(WAREHOUSE_TABLES) * len(OUTCOMES)
    assert_same_rows(counts, con.sql(CONSISTENT_PUBLISH_SQL).fetchall())
    published = published_tables(spark, "publish_test")
    assert total_violations(warehouse_integrity(published)) == 0
    for table in WAREHOUSE_TABLES:
        assert sum(r.rows for r in counts if r.table_name == table) == t[table].count()

    mart = build_sales_mart(spark, published, "publish_test.sales", str(tmp_path))
    assert_same_rows(mart.collect(), con.sql(SALES_MART_SQL).fetchall())
    lines = published["lineitem"].agg(F.count("*"), F.sum(F.expr("l_extendedprice * (1 - l_discount)"))).first()
    assert_same_rows([mart.agg(F.count("*"), F.sum("revenue")).first()], [lines])
    rebuilt = build_sales_mart(spark, published, "publish_test.sales", str(tmp_path))
    assert rebuilt.count() == lines[0]


def _refused(spark, table):
    rows = spark.table(f"cascade_test.{table}_quarantine").collect()
    return sorted((row[0], row.outcome, row.copies) for row in rows)


def test_refused_customer_takes_orders_and_lines_along(spark, tmp_path):
    order = ("F", D("10.00"), DAY(1995, 1, 5), "1-URGENT", "k", 0, "ok")
    t = build(spark, customer=[(1, "C1", "a" * 41, 0, "20-1", D("1.00"), "BUILDING", "c"),
                               (2, "C2", "a", 0, "20-2", D("1.00"), "BUILDING", "c")],
              orders=[(10, 1, *order), (11, 2, *order)],
              lineitem=[line(10, 1, 1, 1), line(11, 1, 1, 1), line(10, 2, 1, 2)])
    publish_consistent(spark, t, "cascade_test", str(tmp_path))
    assert _refused(spark, "customer") == [(1, "too_long", 1)]
    assert _refused(spark, "orders") == [(10, "orphan", 1)]
    assert _refused(spark, "lineitem") == [(10, "orphan", 1), (10, "orphan", 1)]
    assert [r.l_orderkey for r in spark.table("cascade_test.lineitem").collect()] == [11]


def test_first_outcome_that_applies(spark, tmp_path):
    t = build(spark, part=[(1, "p", "m", "b", "t", 1, "c", D("1.00"), "c"), (1, "p", "m", "b", "t", 1, "c", D("1.00"), None),
                           (2, "p", "m", "b", "t", 1, "c", D("1.00"), "c"), (2, "p", "m", "b", "t", 1, "c", D("1.00"), "c"),
                           (2, "p", "m", "b", "t", 1, "c", D("1.00"), "c"), (None, "p", "m", "b", "t", 1, "c", D("1.00"), "c"),
                           (None, "p", "m", "b", "t", 1, "c", D("1.00"), "c")],
              partsupp=[(2, 9, 1, D("1.00"), "c"), (2, 9, 1, D("1.00"), "c"), (1, 1, 1, D("1.00"), "c"), (2, 1, 1, D("1.00"), "c")])
    counts = publish_consistent(spark, t, "cascade_test", str(tmp_path))
    # The row with a NULL comment still makes its key's other row a conflict.
    part = {r.outcome: r.rows for r in counts.where("table_name = 'part'").collect()}
    assert part == {"null_column": 3, "too_long": 0, "key_conflict": 1, "repeated_row": 2, "orphan": 0, "published": 1}
    # Of two equal rows without a parent, one is a repeat and the other an orphan.
    assert _refused(spark, "partsupp") == [(1, "orphan", 1), (2, "orphan", 1), (2, "repeated_row", 1)]


def test_row_repeated_many_times_is_stored_once(spark, tmp_path):
    t = build(spark)
    one = spark.createDataFrame([line(10, 1, 1, 1)], t["lineitem"].schema)
    tables = Tables({name: t[name] for name in WAREHOUSE_TABLES}
                    | {"lineitem": one.crossJoin(spark.range(20000)).drop("id")})
    publish_consistent(spark, tables, "cascade_test", str(tmp_path))
    assert spark.table("cascade_test.lineitem").count() == 1
    assert _refused(spark, "lineitem") == [(10, "repeated_row", 19999)]


def test_rows_with_a_shared_key_are_found_once(spark, tmp_path):
    rows = [(1, "A", "a"), (2, "B", "b"), (2, "B", "b"), (3, "C", "c"), (3, "C", None), (3, "C", None), (None, "D", "d"), (None, "D", "d")]
    path = str(tmp_path / "region")
    spark.createDataFrame(rows, "r_regionkey int, r_name string, r_comment string").write.parquet(path)
    judged = judge_rows("region", spark.read.parquet(path), {}, str(tmp_path / "keys"))
    assert sorted((r.r_name, r.outcome, r.copies) for r in judged.collect()) == [
        ("A", "published", 1), ("B", "published", 1), ("B", "repeated_row", 1), ("C", "key_conflict", 1), ("C", "key_conflict", 2),
        ("D", "null_column", 1), ("D", "null_column", 1)]
    plan = judged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # Once for the rows with a key of their own, once for the others.
    assert plan.count("FileScan parquet [r_regionkey") == 2


def test_mart_amounts_are_exact(spark, tmp_path):
    t = build(spark, lineitem=[line(10, 1, 1, 1, qty="3", price="100.01", disc="0.05", tax="0.07")])
    publish_consistent(spark, t, "cascade_test", str(tmp_path))
    row = build_sales_mart(spark, published_tables(spark, "cascade_test"), "cascade_test.sales", str(tmp_path)).first()
    assert (row.revenue, row.charge, row.profit) == (D("95.0095"), D("101.660165"), D("89.0095"))
    assert (row.cust_nation, row.supp_region, row.c_mktsegment) == ("JAPAN", "ASIA", "AUTOMOBILE")
    assert isinstance(row.l_quantity, Decimal)
