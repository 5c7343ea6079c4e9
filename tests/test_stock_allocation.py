"""Stock shared out among open order lines: against SQL, and by hand."""

from __future__ import annotations

import os

import duckdb
import pytest

from quarry.plans.publish import publish_consistent, published_tables
from quarry.plans.quality_sql import STOCK_ALLOCATION_SQL
from quarry.plans.stock_allocation import allocate_stock
from quarry.sources.tables import TableFolder, Tables
from tests.conftest import data_root
from tests.helpers import assert_same_rows
from tests.test_warehouse_cases import DAY, D


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_sql(spark, tmp_path, scale):
    folder = os.path.join(data_root(), scale)
    con = duckdb.connect()
    for name in os.listdir(folder):
        con.execute(f"CREATE VIEW {name.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{folder}/{name}')")
    publish_consistent(spark, TableFolder(spark, folder), "allocation_test", str(tmp_path / "tables"))
    found = allocate_stock(published_tables(spark, "allocation_test"), str(tmp_path / "run")).collect()
    assert_same_rows(found, con.sql(STOCK_ALLOCATION_SQL).fetchall())


def _allocated(spark, folder, stock, orders, lines):
    """{(order, line): (allocated, ready)}; lines are (order, line, part, supplier, quantity, status)."""
    t = Tables({
        "partsupp": spark.createDataFrame(stock, "ps_partkey long, ps_suppkey long, ps_availqty int"),
        "orders": spark.createDataFrame(orders, "o_orderkey long, o_orderdate date"),
        "lineitem": spark.createDataFrame([(o, n, p, s, D(q), status) for o, n, p, s, q, status in lines],
                                          "l_orderkey long, l_linenumber int, l_partkey long, l_suppkey long, "
                                          "l_quantity decimal(15,2), l_linestatus string")})
    return {(r.l_orderkey, r.l_linenumber): (r.allocated, r.order_ready) for r in allocate_stock(t, str(folder)).collect()}


def test_oldest_orders_first(spark, tmp_path):
    assert _allocated(
        spark, tmp_path, [(1, 1, 10), (2, 1, 5), (3, 1, -4)],
        [(7, DAY(1995, 1, 2)), (8, DAY(1995, 1, 1)), (9, DAY(1995, 1, 2))],
        [(7, 2, 1, 1, "3.50", "O"), (7, 1, 1, 1, "2", "O"), (9, 1, 1, 1, "1", "O"), (8, 1, 1, 1, "6", "O"),
         (8, 2, 1, 1, "-3", "O"), (8, 3, 2, 1, "5", "O"), (8, 4, 1, 1, "9", "F"), (9, 2, 3, 1, "0", "O")],
    ) == {(8, 1): (D(6), True), (8, 2): (D(0), True), (8, 3): (D(5), True), (7, 1): (D(2), False), (7, 2): (D(2), False),
          (9, 1): (D(0), False), (9, 2): (D(0), False)}


def test_stock_that_everybody_orders_is_used_up_exactly(spark, tmp_path):
    orders = [(key, DAY(1995, 1, 1 + key % 20)) for key in range(3000)]
    found = _allocated(spark, tmp_path, [(1, 1, 5000)], orders, [(key, 1, 1, 1, "3", "O") for key, _ in orders])
    left, expected = 5000, {}
    for key, _ in sorted(orders, key=lambda order: (order[1], order[0])):
        given = min(3, left)
        left -= given
        expected[key, 1] = (D(given), given == 3)
    assert found == expected
