"""Driver shifts, flows between map cells, waits for passengers, double bookings and speed outliers: against SQL, a plain loop, and hand-written cases."""

from __future__ import annotations

import datetime
import os
import random
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.functions.geo import map_cell
from quarry.operators.cleaning import cleaned_trips
from quarry.plans import trip_movements, trips_sql
from tests.conftest import data_root
from tests.helpers import assert_same_rows

D = Decimal


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("report,sql,months", [
    (trip_movements.driver_shifts, trips_sql.DRIVER_SHIFTS_SQL, ["raw"]),
    (trip_movements.cell_flows, trips_sql.TRIP_CELL_FLOWS_SQL, ["raw", "feb"]),
    (trip_movements.speed_outliers, trips_sql.TRIP_SPEED_OUTLIERS_SQL, ["raw", "feb"]),
    (trip_movements.dropoff_waits, trips_sql.DROPOFF_WAITS_SQL, ["raw", "feb"]),
    (trip_movements.double_bookings, trips_sql.DOUBLE_BOOKINGS_SQL, ["raw", "feb"]),
], ids=["shifts", "flows", "speed", "waits", "bookings"])
def test_report_matches_sql(spark, scale, report, sql, months):
    con = duckdb.connect()
    folder = os.path.join(data_root(), scale)
    for month in ("raw", "feb"):
        con.execute(f"CREATE VIEW taxi_trips_{month} AS SELECT * FROM read_parquet('{folder}/taxi_trips_{month}.parquet')")
    raw = spark.read.parquet(*[f"{folder}/taxi_trips_{month}.parquet" for month in months])
    assert_same_rows(report(cleaned_trips(raw)).collect(), con.sql(sql).fetchall())


SHIFT_INPUT = "hack_license string, pickup_datetime timestamp_ntz, trip_time_in_secs int, trip_distance decimal(10,2), total_amount decimal(10,2)"


def test_shifts_match_a_plain_loop(spark):
    """One licence holds half of the trips; many pickups are exactly the gap apart."""
    rng = random.Random(5)
    start = datetime.datetime(2012, 12, 30)
    rows = [("UNKNOWN" if i % 2 else f"L{rng.randrange(40)}", start + datetime.timedelta(minutes=30 * rng.randrange(900)),
             rng.choice([None, 60]), D("1.00"), None) for i in range(1200)]
    expected, by_licence = [], {}
    for row in rows:
        by_licence.setdefault(row[0], []).append(row)
    for licence, trips in by_licence.items():
        shifts = []
        for trip in sorted(trips, key=lambda r: r[1]):
            if not shifts or trip[1] - shifts[-1][-1][1] > datetime.timedelta(hours=4):
                shifts.append([])
            shifts[-1].append(trip)
        for shift in shifts:
            secs = [r[2] for r in shift if r[2] is not None]
            expected.append((licence, shift[0][1], shift[-1][1], len(shift), sum(secs) if secs else None, D(len(shift)), None))
    assert_same_rows(trip_movements.driver_shifts(spark.createDataFrame(rows, SHIFT_INPUT)).collect(), expected)


def test_exact_gap_keeps_the_shift(spark):
    at = [datetime.datetime(2013, 1, 1, 22, 0), datetime.datetime(2013, 1, 2, 2, 0), datetime.datetime(2013, 1, 2, 6, 1)]
    shifts = trip_movements.driver_shifts(spark.createDataFrame([("A", t, 1, D(1), D(1)) for t in at], SHIFT_INPUT))
    assert sorted((r.shift_start, r.trips) for r in shifts.collect()) == [(at[0], 2), (at[2], 1)]


def test_one_row_per_licence_and_slot_is_put_in_order(spark):
    trips = spark.range(100000).select(
        F.lit("UNKNOWN").alias("hack_license"), F.lit(datetime.datetime(2013, 1, 1)).cast("timestamp_ntz").alias("pickup_datetime"),
        F.lit(1).alias("trip_time_in_secs"), F.lit(D(1)).alias("trip_distance"), F.lit(D(1)).alias("total_amount"))
    plan = trip_movements.driver_shifts(trips)._jdf.queryExecution().executedPlan().toString()
    # The trips are combined before the first shuffle, so the window never sees them.
    assert plan.rindex("partial_sum") > plan.rindex("Exchange")


@pytest.mark.parametrize("text,cell", [
    ("-73.985", "-73.99"), ("-73.98", "-73.98"), ("-73.98000", "-73.98"), ("73.989999", "73.98"), ("+1.5", "1.50"), (".5", "0.50"),
    ("-.001", "-0.01"), ("-0.00000000000000000000000000000000000000001", "-0.01"), ("0.001", "0.00"), ("180", "180.00"), ("-180.00", "-180.00"),
    ("-179.999", "-180.00"), ("180.000000000000000000000000000000000001", None), ("181", None), ("0", None), ("-0.000", None),
    ("5.", "5.00"), ("-5.", "-5.00"), ("-1.230", "-1.23"), ("007.5", "7.50"), ("1.5 ", None), (".", None),
    ("", None), ("NA", None), ("1,25", None), ("1e2", None), (None, None), ("9" * 50, None)])
def test_map_cells(spark, text, cell):
    got = spark.createDataFrame([(text,)], "c string").select(map_cell(F.col("c"), 180)).first()[0]
    assert got == (None if cell is None else D(cell))


def test_cells_are_worked_out_once_for_each_trip(spark):
    schema = ("pickup_longitude string, pickup_latitude string, dropoff_longitude string, dropoff_latitude string, "
              "trip_time_in_secs int, total_amount decimal(10,2)")
    here, there = ("-73.985", "40.75"), ("-73.98", "40.7")
    trips = spark.createDataFrame([(*here, *there, 60, D(5)), (*here, *there, 61, None), (*here, *here, None, None), (*here, "0", "0", 1, D(1)),
                                   (*here, "-73.98", None, 1, D(1)), ("bad", "40.75", *there, 1, D(1)), (None, None, None, None, 1, D(1))], schema)
    flows = trip_movements.cell_flows(trips)
    start, end = (D("-73.99"), D("40.75")), (D("-73.98"), D("40.70"))
    assert_same_rows(flows.collect(), [(*start, *end, 2, D(5), D("60.5")), (*start, *start, 1, None, None)])
    plan = flows._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "longitude" in line]


def test_speed_limit_is_exact(spark):
    rows = [(D("5.00"), 180), (D("5.01"), 180), (D("5.00"), 179), (D("1.00"), 0), (D("1.00"), -5), (D("-1.00"), 0), (D("9999.00"), None)]
    day = datetime.datetime(2013, 2, 1)
    trips = spark.createDataFrame([(day, *r) for r in rows], "pickup_datetime timestamp_ntz, trip_distance decimal(10,2), trip_time_in_secs int")
    assert tuple(trip_movements.speed_outliers(trips).first())[1:] == (7, 2, 2)


WAIT_INPUT = "medallion string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, dropoff_longitude string, dropoff_latitude string"


def _waits(spark, rows):
    """(dropoffs, next fares, mean wait) per longitude cell; times are in minutes."""
    start = datetime.datetime(2013, 1, 31, 21, 0)
    rows = [(taxi, start + datetime.timedelta(minutes=up), start + datetime.timedelta(minutes=down), lon, "40.5") for taxi, up, down, lon in rows]
    found = trip_movements.dropoff_waits(spark.createDataFrame(rows, WAIT_INPUT)).collect()
    return {str(r.dropoff_lon): (r.dropoffs, r.next_fares, r.avg_wait_secs) for r in found}


def test_waits_for_the_next_passenger(spark):
    assert _waits(spark, [
        ("A", 0, 10, "1"), ("A", 250, 260, "2"),  # exactly four hours later
        ("B", 0, 10, "3"), ("B", 251, 260, "4"),  # a minute more
        ("C", 0, 10, "5"), ("C", 10, 20, "bad"), ("C", 20, 30, "6"),  # no cell, but still the next pickup
        ("D", 50, 10, "7"), ("D", 20, 60, "8"), ("D", 80, 90, "9"),  # ends before it starts
        ("UNKNOWN", 0, 10, "10"), ("UNKNOWN", 11, 12, "10"),
    ]) == {"1.00": (1, 1, D(14400)), "2.00": (1, 0, None), "3.00": (1, 0, None), "4.00": (1, 0, None), "5.00": (1, 1, D(0)),
           "6.00": (1, 0, None), "7.00": (1, 1, D(4200)), "8.00": (1, 1, D(1200)), "9.00": (1, 0, None)}


def test_waits_match_a_plain_search_with_one_busy_taxi(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        up = rng.randrange(6000)
        rows.append(("busy" if i % 2 else f"T{rng.randrange(30)}", up, up + rng.randrange(-30, 300), str(rng.randrange(1, 5))))
    waits = {}
    for taxi, up, down, lon in rows:
        following = min((r[1] for r in rows if r[0] == taxi and r[1] > up and r[1] >= down), default=None)
        waits.setdefault(f"{lon}.00", []).append(None if following is None or following - down > 240 else 60 * (following - down))
    expected = {}
    for cell, found in waits.items():
        known = [w for w in found if w is not None]
        expected[cell] = (len(found), len(known), (D(sum(known)) / len(known)).quantize(D("0.000001"), "ROUND_HALF_UP"))
    assert _waits(spark, rows) == expected


def test_equal_trips_are_shuffled_once(spark):
    rows = [("A", 0, 10, "1")] * 3 + [("A", 20, 30, "2")] * 2 + [(None, 0, 10, "3"), ("A", 25, 40, None)]
    assert _waits(spark, rows) == {"1.00": (3, 3, D(600)), "2.00": (2, 0, None)}
    trips = spark.createDataFrame([], WAIT_INPUT)
    plan = trip_movements.dropoff_waits(trips)._jdf.queryExecution().executedPlan().toString()
    # Copies for the slots are made after the first shuffle, which gets trips that are already combined.
    assert plan.rindex("Generate") < plan.rindex("Exchange") < plan.rindex("partial_count")


def _double_booked(spark, rows):
    """(trips, double-booked ones) per day of February 2013; times are in minutes since its start."""
    start = datetime.datetime(2013, 2, 1)
    rows = [(taxi, start + datetime.timedelta(minutes=up), start + datetime.timedelta(minutes=down)) for taxi, up, down in rows]
    trips = spark.createDataFrame(rows, "medallion string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    return {r.pickup_date.day: (r.trips, r.double_booked) for r in trip_movements.double_bookings(trips).collect()}


def test_double_bookings(spark):
    day = 1440
    assert _double_booked(spark, [
        ("A", 0, 10), ("A", 10, 20), ("A", 19, 30),  # the second begins as the first ends
        ("B", 0, 10), ("B", 0, 10), ("B", 5, 6), ("B", 5, 6),  # lines sent twice
        ("C", day - 10, 3 * day + 5), ("C", 3 * day, 3 * day + 1), ("C", 3 * day + 5, 3 * day + 9),  # over several days
        ("D", 9, 3), ("D", 10, 12), ("UNKNOWN", 0, 10), ("UNKNOWN", 5, 10),
    ]) == {1: (10, 3), 4: (2, 1)}


def test_double_bookings_match_a_plain_search_with_one_busy_taxi(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        up = rng.randrange(12000)
        rows.append(("busy" if i % 3 == 0 else f"T{rng.randrange(60)}", up, up + rng.choice([-5, 5, 20, 20, 3000 if i % 50 == 1 else 30])))
    expected = {}
    for taxi, up, _ in rows:
        trips, taken = expected.get(1 + up // 1440, (0, 0))
        expected[1 + up // 1440] = trips + 1, taken + any(r[0] == taxi and r[1] < up < r[2] for r in rows)
    assert _double_booked(spark, rows) == expected
