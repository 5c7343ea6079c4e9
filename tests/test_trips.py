"""Trip load rules, cleanup and trip reports: hand-written rows and the sf0.01 feed
against the DuckDB restatement of the rules."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from quarry import jobs
from quarry.operators.cleaning import cleaned_trips, delete_zero_trips, load_trips
from quarry.plans import trip_quality, trips, trips_sql, quality_sql
from quarry.schemas import TRIP_NAMES, TRIPS_RAW_SCHEMA
from quarry.sources.tables import read_table
from tests.helpers import assert_same_rows

D = Decimal


def raw_row(licence, pickup, distance, payment, fare, tip, total, **other):
    values = dict(medallion="M1", hack_license=licence, pickup_datetime=pickup,
                  dropoff_datetime="1/2/2013 3:20", trip_time_in_secs="600", trip_distance=distance,
                  pickup_longitude="-73.99", pickup_latitude="40.75", dropoff_longitude="-73.97",
                  dropoff_latitude="40.76", payment_type=payment, fare_amount=fare, surcharge="0.50",
                  mta_tax="0.50", tip_amount=tip, tolls_amount="0.00", total_amount=total)
    values.update(other)
    return tuple(values[n] for n in TRIP_NAMES)


@pytest.fixture(scope="module")
def handmade(spark):
    rows = [
        raw_row("A", "1/2/2013 3:04", "1.00", "CRD", "8", "2", "10"),
        raw_row("A", "2013-01-02 03:04:00", "2.00", "CRD", "bad", "4", "20"),
        raw_row("B", "3/10/2013 2:30", "0.005", "CSH", "5", "0", "-6"),
        raw_row("B", "2/30/2013 1:00", "1.00", "CSH", "5", None, None),
        raw_row("NA", "01/02/2013 03:04", "3.00", None, "7", "1", "8"),
        raw_row("C", "1/2/2013 3:04", "0.004", "CRD", "5", "9", "99"),
        raw_row("C", "1/2/2013 3:04", "bad", "CRD", "5", "9", "99"),
        raw_row("C", "1/2/2013 3:04", "1.00", "CRD", "5", "9", "0"),
    ]
    return spark.createDataFrame(rows, TRIPS_RAW_SCHEMA)


def test_load_rules(handmade):
    loaded = {i: r for i, r in enumerate(load_trips(handmade).collect())}
    assert loaded[0].pickup_datetime == datetime.datetime(2013, 1, 2, 3, 4)
    assert loaded[1].pickup_datetime == datetime.datetime(2013, 1, 1, 12, 2)
    assert loaded[1].fare_amount == D("0.00")
    assert loaded[2].pickup_datetime == datetime.datetime(2013, 3, 10, 2, 30)
    assert loaded[2].trip_distance == D("0.01")
    assert loaded[3].pickup_datetime == datetime.datetime(2013, 1, 1, 12, 2)
    assert loaded[3].tip_amount is None and loaded[3].total_amount is None
    assert loaded[4].hack_license == "UNKNOWN" and loaded[4].payment_type == "UNK"
    assert loaded[5].trip_distance == D("0.00")
    assert loaded[6].trip_distance == D("0.00")


def test_cleanup_and_reports(handmade):
    cleaned = cleaned_trips(handmade)
    assert cleaned.count() == 5
    assert trips.avg_fare(cleaned).first().avg_fare == D("8")
    assert tuple(trips.fare_range(cleaned).first()) == (D("20.00"), D("-6.00"))
    assert tuple(trips.top_driver(cleaned).first()) == ("A", 2)
    tips = {r.payment_type: r.avg_tip for r in trips.tips_by_payment(cleaned).collect()}
    assert tips == {"CRD": D("3"), "CSH": D("0"), "UNK": D("1")}


def test_cleanup_is_idempotent_and_partitions_input(handmade):
    loaded = load_trips(handmade)
    once = delete_zero_trips(loaded)
    twice = delete_zero_trips(once)
    assert_same_rows(once.collect(), twice.collect())
    removed = loaded.exceptAll(once)
    assert once.count() + removed.count() == loaded.count()


@pytest.fixture(scope="module")
def raw(spark, folder):
    return read_table(spark, folder, "taxi_trips_raw")


def test_load_matches_sql(raw, duck):
    assert_same_rows(load_trips(raw).collect(), duck.sql(trips_sql.LOADED_TRIPS_SQL).fetchall())


REPORTS = [
    (trips.avg_fare, trips_sql.AVG_FARE_SQL),
    (trips.fare_range, trips_sql.FARE_RANGE_SQL),
    (trips.top_driver, trips_sql.TOP_DRIVER_SQL),
    (trips.tips_by_payment, trips_sql.TIPS_BY_PAYMENT_SQL),
    (trips.hourly_demand, trips_sql.HOURLY_DEMAND_SQL),
    (trips.driver_daily_summary, trips_sql.DRIVER_DAILY_SUMMARY_SQL),
    (trips.top_drivers_per_day, trips_sql.TOP_DRIVERS_PER_DAY_SQL),
    (trips.medallion_driver_counts, trips_sql.MEDALLION_DRIVER_COUNTS_SQL),
    (trips.payment_daily_mix, trips_sql.PAYMENT_DAILY_MIX_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_trip_report_matches_sql(raw, duck, report, sql):
    result = report(cleaned_trips(raw)).collect()
    assert result, "empty result"
    assert_same_rows(result, duck.sql(sql).fetchall())


def test_quality_reports_match_sql(raw, duck):
    assert_same_rows(trip_quality.trip_load_quality(raw).collect(),
                     duck.sql(quality_sql.TRIP_LOAD_QUALITY_SQL).fetchall())
    assert_same_rows(trip_quality.trip_column_check(load_trips(raw)).collect(),
                     duck.sql(quality_sql.TRIP_COLUMN_CHECK_SQL).fetchall())
    dups = trip_quality.exact_duplicates(raw).collect()
    assert dups
    assert_same_rows(dups, duck.sql(quality_sql.TRIP_EXACT_DUPLICATES_SQL).fetchall())


def _rank_ok(values, got, q):
    """``got`` occurs in ``values`` and its rank lies within 1% of ceil(q * n)."""
    import math
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    if n < 100:
        return got == values[target - 1]
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_fare_quantiles_within_rank_error(raw):
    cleaned = cleaned_trips(raw)
    by_type: dict = {}
    for r in cleaned.select("payment_type", "total_amount").collect():
        if r.total_amount is not None:
            by_type.setdefault(r.payment_type, []).append(r.total_amount)
    result = trips.fare_quantiles(cleaned).collect()
    assert {r.payment_type for r in result} == set(by_type)
    for r in result:
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(by_type[r.payment_type], got, q), (r.payment_type, q, got)


def test_driver_count_approx_close(raw):
    cleaned = cleaned_trips(raw)
    from pyspark.sql import functions as F
    exact = {r[0]: r[1] for r in cleaned.groupBy(F.to_date("pickup_datetime"))
             .agg(F.count_distinct("hack_license")).collect()}
    for r in trips.driver_count_approx(cleaned).collect():
        e = exact[r.pickup_date]
        if e <= 100:
            assert r.drivers == e
        else:
            assert abs(r.drivers - e) <= 0.05 * e


def test_trip_cleanup_job_switches_table(spark, folder):
    table = jobs.trip_cleanup(spark, folder)
    expected = cleaned_trips(read_table(spark, folder, "taxi_trips_raw"))
    assert_same_rows(table.collect(), expected.collect())
