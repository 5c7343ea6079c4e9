"""Warehouse analyses and validation against DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators.dedupe import drop_exact_repeats
from quarry.operators.integrity import warehouse_integrity
from quarry.plans import analytics, analytics_sql, quality_sql
from quarry.sources.tables import TableFolder
from tests.helpers import assert_same_rows

EXACT = [
    (analytics.customer_order_summary, analytics_sql.CUSTOMER_ORDER_SUMMARY_SQL),
    (analytics.customer_revenue_rank, analytics_sql.CUSTOMER_REVENUE_RANK_SQL),
    (analytics.monthly_revenue_running, analytics_sql.MONTHLY_REVENUE_RUNNING_SQL),
    (analytics.nation_trade_matrix, analytics_sql.NATION_TRADE_MATRIX_SQL),
    (analytics.part_cost_spread, analytics_sql.PART_COST_SPREAD_SQL),
    (analytics.revenue_rollup, analytics_sql.REVENUE_ROLLUP_SQL),
    (analytics.supplier_late_rate, analytics_sql.SUPPLIER_LATE_RATE_SQL),
    (analytics.supplier_revenue_rank, analytics_sql.SUPPLIER_REVENUE_RANK_SQL),
    (analytics.heavy_hitter_suppliers, analytics_sql.HEAVY_HITTER_SUPPLIERS_SQL),
    (analytics.order_total_mismatch, analytics_sql.ORDER_TOTAL_MISMATCH_SQL),
    (warehouse_integrity, quality_sql.WAREHOUSE_INTEGRITY_SQL),
    (lambda t: drop_exact_repeats(t["orders"]), analytics_sql.ORDERS_DEDUPE_SQL),
]


@pytest.fixture(scope="module")
def t(spark, folder):
    return TableFolder(spark, folder)


@pytest.mark.parametrize("analysis,sql", EXACT, ids=[f.__name__ for f, _ in EXACT])
def test_analysis_matches_sql(t, duck, analysis, sql):
    result = analysis(t).collect()
    assert result, "empty result"
    assert_same_rows(result, duck.sql(sql).fetchall())


def test_rollup_subtotals_add_up(t):
    rows = analytics.revenue_rollup(t).collect()
    grand = [r for r in rows if r.r_name is None]
    regions = [r for r in rows if r.r_name is not None and r.n_name is None]
    assert len(grand) == 1
    assert sum(r.revenue for r in regions) == grand[0].revenue
    assert sum(r.lines for r in regions) == grand[0].lines


def test_ship_delay_quantiles_within_rank_error(t):
    li = t["lineitem"].filter(F.col("l_shipmode").isNotNull())
    by_mode: dict = {}
    for r in li.select("l_shipmode", F.datediff("l_receiptdate", "l_shipdate").alias("d")).collect():
        by_mode.setdefault(r.l_shipmode, []).append(r.d)
    for r in analytics.ship_delay_quantiles(t).collect():
        values = sorted(by_mode[r.l_shipmode])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_distinct_customers_approx_close(t, duck):
    exact = {(r[0], r[1]): r[2] for r in duck.sql(
        "SELECT n_name, CAST(extract(year FROM o_orderdate) AS INTEGER), count(DISTINCT o_custkey) "
        "FROM wh_orders, wh_customer, wh_nation WHERE o_custkey = c_custkey AND c_nationkey = n_nationkey "
        "GROUP BY 1, 2").fetchall()}
    got = {(r.n_name, r.o_year): r.customers for r in analytics.distinct_customers_approx(t).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert got[k] == e if e <= 100 else abs(got[k] - e) <= 0.05 * e
