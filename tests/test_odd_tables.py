"""Every query with expected-result SQL, on the small tables with NULLs, repeated rows and
repeated keys."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from quarry.operators.cleaning import cleaned_trips, load_trips
from quarry.operators.dedupe import drop_exact_repeats
from quarry.operators.integrity import warehouse_integrity
from quarry.plans import analytics, analytics_sql, quality_sql, trip_quality, trips, trips_sql
from quarry.sources.tables import TableFolder, read_table
from tests.conftest import data_root
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def odd_folder():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_folder):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(odd_folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _warehouse_cases():
    return [
        ("customer_order_summary", analytics.customer_order_summary, analytics_sql.CUSTOMER_ORDER_SUMMARY_SQL),
        ("customer_revenue_rank", analytics.customer_revenue_rank, analytics_sql.CUSTOMER_REVENUE_RANK_SQL),
        ("monthly_revenue_running", analytics.monthly_revenue_running, analytics_sql.MONTHLY_REVENUE_RUNNING_SQL),
        ("nation_trade_matrix", analytics.nation_trade_matrix, analytics_sql.NATION_TRADE_MATRIX_SQL),
        ("part_cost_spread", analytics.part_cost_spread, analytics_sql.PART_COST_SPREAD_SQL),
        ("revenue_rollup", analytics.revenue_rollup, analytics_sql.REVENUE_ROLLUP_SQL),
        ("supplier_late_rate", analytics.supplier_late_rate, analytics_sql.SUPPLIER_LATE_RATE_SQL),
        ("supplier_revenue_rank", analytics.supplier_revenue_rank, analytics_sql.SUPPLIER_REVENUE_RANK_SQL),
        ("heavy_hitter_suppliers", analytics.heavy_hitter_suppliers, analytics_sql.HEAVY_HITTER_SUPPLIERS_SQL),
        ("order_total_mismatch", analytics.order_total_mismatch, analytics_sql.ORDER_TOTAL_MISMATCH_SQL),
        ("warehouse_integrity", warehouse_integrity, quality_sql.WAREHOUSE_INTEGRITY_SQL),
        ("orders_dedupe", lambda t: drop_exact_repeats(t["orders"]), analytics_sql.ORDERS_DEDUPE_SQL),
    ]


CASES = _warehouse_cases()


@pytest.mark.parametrize("name,analysis,sql", CASES, ids=[c[0] for c in CASES])
def test_warehouse_on_odd_tables(spark, odd_folder, odd_duck, name, analysis, sql):
    result = analysis(TableFolder(spark, odd_folder)).collect()
    assert_same_rows(result, odd_duck.sql(sql).fetchall())


TRIP_CASES = [
    ("loaded", lambda raw: load_trips(raw), trips_sql.LOADED_TRIPS_SQL),
    ("avg_fare", lambda raw: trips.avg_fare(cleaned_trips(raw)), trips_sql.AVG_FARE_SQL),
    ("tips_by_payment", lambda raw: trips.tips_by_payment(cleaned_trips(raw)), trips_sql.TIPS_BY_PAYMENT_SQL),
    ("hourly_demand", lambda raw: trips.hourly_demand(cleaned_trips(raw)), trips_sql.HOURLY_DEMAND_SQL),
    ("top_drivers_per_day", lambda raw: trips.top_drivers_per_day(cleaned_trips(raw)), trips_sql.TOP_DRIVERS_PER_DAY_SQL),
    ("load_quality", trip_quality.trip_load_quality, quality_sql.TRIP_LOAD_QUALITY_SQL),
    ("exact_duplicates", trip_quality.exact_duplicates, quality_sql.TRIP_EXACT_DUPLICATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", TRIP_CASES, ids=[c[0] for c in TRIP_CASES])
def test_trips_on_odd_tables(spark, odd_folder, odd_duck, name, job, sql):
    result = job(read_table(spark, odd_folder, "taxi_trips_raw")).collect()
    assert_same_rows(result, odd_duck.sql(sql).fetchall())
