"""Hand-written cases for the daily trip reports: ties, case-sensitive licences, NULL sums,
the default time's hour, and the share of each payment type."""

from __future__ import annotations

import datetime
from decimal import Decimal

from quarry.operators.cleaning import cleaned_trips
from quarry.plans import trips
from quarry.schemas import TRIP_NAMES, TRIPS_RAW_SCHEMA

D = Decimal


def raw(licence, pickup, total="10.00", tip="1.00", distance="1.00", payment="CRD", medallion="M1"):
    values = dict(medallion=medallion, hack_license=licence, pickup_datetime=pickup,
                  dropoff_datetime="1/2/2013 3:20", trip_time_in_secs="600", trip_distance=distance,
                  pickup_longitude="0", pickup_latitude="0", dropoff_longitude="0", dropoff_latitude="0",
                  payment_type=payment, fare_amount="8.00", surcharge="0.50", mta_tax="0.50", tip_amount=tip,
                  tolls_amount="0.00", total_amount=total)
    return tuple(values[n] for n in TRIP_NAMES)


def frame(spark, rows):
    return cleaned_trips(spark.createDataFrame(rows, TRIPS_RAW_SCHEMA))


def test_top_drivers_per_day_ties_and_case(spark):
    rows = ([raw("b", "1/2/2013 3:04")] * 2 + [raw("B", "1/2/2013 4:04")] * 2 + [raw("a", "1/2/2013 5:04")] * 2
            + [raw("c", "1/2/2013 6:04")] + [raw(None, "1/3/2013 1:00")])
    got = [(r.pickup_date.day, r.rank, r.hack_license, r.rides)
           for r in trips.top_drivers_per_day(frame(spark, rows)).orderBy("pickup_date", "rank").collect()]
    # Ties on rides break by licence in binary order ('B' < 'a' < 'b'); the missing licence
    # competes as UNKNOWN.
    assert got == [(2, 1, "B", 2), (2, 2, "a", 2), (2, 3, "b", 2), (3, 1, "UNKNOWN", 1)]


def test_daily_summary_sums_skip_nulls(spark):
    rows = [raw("A", "1/2/2013 3:04", total=None, tip=None), raw("A", "1/2/2013 9:04", total=None, tip="2.00"),
            raw("A", "bad")]
    got = {(r.hack_license, r.pickup_date): r for r in trips.driver_daily_summary(frame(spark, rows)).collect()}
    day = got[("A", datetime.date(2013, 1, 2))]
    assert day.rides == 2 and day.total_amount is None and day.tip_amount == D("2.00")
    assert got[("A", datetime.date(2013, 1, 1))].rides == 1


def test_hourly_demand_default_time_hour(spark):
    rows = [raw("A", "bad"), raw("A", "1/1/2013 12:59", total="5.00", distance="3.00")]
    got = trips.hourly_demand(frame(spark, rows)).collect()
    assert len(got) == 1
    row = got[0]
    assert row.hour_start == datetime.datetime(2013, 1, 1, 12, 0) and row.trips == 2
    assert row.revenue == D("15.00") and row.avg_distance == D("2.000000")


def test_medallion_counts_are_case_sensitive(spark):
    rows = [raw("a", "1/2/2013 3:04"), raw("A", "1/2/2013 3:05"), raw("a", "1/2/2013 3:06"), raw(None, "1/2/2013 3:07")]
    got = {r.medallion: (r.drivers, r.rides) for r in trips.medallion_driver_counts(frame(spark, rows)).collect()}
    assert got == {"M1": (3, 4)}


def test_payment_daily_mix_shares(spark):
    rows = [raw("a", "1/2/2013 3:04", payment="CRD")] * 2 + [raw("a", "1/2/2013 3:04", payment="CSH")]
    got = {r.payment_type: r.trip_share for r in trips.payment_daily_mix(frame(spark, rows)).collect()}
    assert got == {"CRD": D("0.666667"), "CSH": D("0.333333")}


def test_column_check_counts_overlong_values(spark):
    from quarry.operators.cleaning import load_trips
    from quarry.plans.trip_quality import trip_column_check

    rows = [raw("A", "1/2/2013 3:04", medallion="M" * 51), raw("A", "1/2/2013 3:04", payment="CREDIT_CARD_X"),
            raw("A", "1/2/2013 3:04", medallion=None)]
    got = {r.constraint_name: r.violations
           for r in trip_column_check(load_trips(spark.createDataFrame(rows, TRIPS_RAW_SCHEMA))).collect()}
    assert len(got) == 7
    assert got["medallion_length"] == 1 and got["payment_type_length"] == 1
    assert sum(got.values()) == 2


def test_exact_duplicates_treat_null_as_equal(spark):
    from quarry.plans.trip_quality import exact_duplicates

    line = raw("A", "1/2/2013 3:04", tip=None)
    rows = [line, line, line, raw("a", "1/2/2013 3:04", tip=None), raw("A", "1/2/2013 3:04", tip="")]
    got = exact_duplicates(spark.createDataFrame(rows, TRIPS_RAW_SCHEMA)).collect()
    assert [(r.hack_license, r.tip_amount, r.copies) for r in got] == [("A", None, 3)]


def test_load_quality_counts_missing_invalid_defaulted(spark):
    from quarry.plans.trip_quality import trip_load_quality

    rows = [raw(None, "bad", distance="NA", total="1,25"), raw("NA", "2/30/2013 1:00", distance="abc"),
            raw("A", "1/2/2013 3:04")]
    got = {r.column_name: (r.missing, r.invalid, r.defaulted)
           for r in trip_load_quality(spark.createDataFrame(rows, TRIPS_RAW_SCHEMA)).collect()}
    assert len(got) == 17
    assert got["hack_license"] == (2, 0, 2)
    assert got["pickup_datetime"] == (0, 2, 2)
    assert got["trip_distance"] == (1, 1, 2)
    assert got["total_amount"] == (0, 1, 0)
    assert got["medallion"] == (0, 0, 0)
