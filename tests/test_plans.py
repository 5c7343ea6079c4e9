"""Physical plan checks: no cartesian products, nested-loop joins or Python evaluation;
date filters reach the Parquet scan; top-k per group limits before the shuffle."""

from __future__ import annotations

import pytest

from quarry import jobs

READ_ONLY = [
    "pricing_summary", "min_cost_supplier", "shipping_priority", "order_priority", "local_supplier_volume",
    "revenue_change", "volume_shipping", "market_share", "product_profit", "returned_items", "important_stock",
    "ship_modes", "customer_distribution", "promotion_effect", "top_supplier", "part_suppliers",
    "small_quantity_revenue", "large_orders", "discounted_revenue", "excess_stock", "waiting_suppliers",
    "sales_opportunity", "report_row_counts", "trip_column_check", "trip_load_quality_report",
    "trip_exact_duplicates", "avg_fare", "fare_range", "top_driver", "tips_by_payment", "trip_hourly_demand",
    "driver_daily_summary", "top_drivers_per_day", "medallion_driver_counts", "trip_fare_quantiles",
    "driver_count_approx", "payment_daily_mix", "warehouse_integrity_report", "orders_dedupe",
    "customer_order_summary", "customer_revenue_rank", "distinct_customers_approx", "heavy_hitter_suppliers",
    "monthly_revenue_running", "nation_trade_matrix", "part_cost_spread", "revenue_rollup",
    "ship_delay_quantiles", "supplier_late_rate", "supplier_revenue_rank", "order_total_mismatch",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_forbidden_operators(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    df.collect()
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


@pytest.mark.parametrize("name,column", [("revenue_change", "l_shipdate"), ("order_priority", "o_orderdate"),
                                         ("promotion_effect", "l_shipdate"), ("ship_modes", "l_receiptdate")])
def test_date_filters_reach_the_scan(spark, folder, name, column):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = getattr(jobs, name)(spark, folder)
        df.collect()
        plan = _plan(df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and f"{column}," in line]
    assert pushed and f"GreaterThanOrEqual({column}," in pushed[0]


@pytest.mark.parametrize("name", ["top_drivers_per_day", "supplier_revenue_rank"])
def test_top_k_limits_before_shuffle(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    df.collect()
    assert "WindowGroupLimit" in _plan(df) and "Partial" in _plan(df)


def test_shared_aggregate_is_reused(spark, folder):
    for name in ("top_supplier", "heavy_hitter_suppliers"):
        df = getattr(jobs, name)(spark, folder)
        df.collect()
        assert "ReusedExchange" in _plan(df), name
