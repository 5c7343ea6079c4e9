"""Trips that could have shared a taxi: against SQL, a comparison of all pairs, and cases at the limits."""

from __future__ import annotations

import datetime
import os
import random
from decimal import Decimal

import duckdb
import pytest

from quarry.operators.cleaning import cleaned_trips
from quarry.plans.ride_sharing import sharing_potential
from quarry.plans.trips_sql import TRIP_SHARING_SQL
from tests.conftest import data_root
from tests.helpers import assert_same_rows

START = datetime.datetime(2013, 1, 31, 23, 0)
INPUT = ("medallion string, pickup_datetime timestamp_ntz, pickup_longitude string, pickup_latitude string, "
         "dropoff_longitude string, dropoff_latitude string")


def _shared(spark, folder, rows):
    """(trips, shareable) per hour from the start; pickup times are in minutes."""
    rows = [(taxi, START + datetime.timedelta(minutes=minute), *places) for taxi, minute, *places in rows]
    found = sharing_potential(spark.createDataFrame(rows, INPUT), str(folder)).collect()
    return {(r.hour_start - START) // datetime.timedelta(hours=1): (r.trips, r.shareable) for r in found}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_sql(spark, tmp_path, scale):
    con = duckdb.connect()
    paths = {name: os.path.join(data_root(), scale, f"{name}.parquet") for name in ("taxi_trips_raw", "taxi_trips_feb")}
    for name, path in paths.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    found = sharing_potential(cleaned_trips(spark.read.parquet(*paths.values())), str(tmp_path)).collect()
    assert_same_rows(found, con.sql(TRIP_SHARING_SQL).fetchall())


def test_matches_comparison_of_all_pairs(spark, tmp_path):
    """Many distances are exactly the limit; one medallion has half of the trips, and some trips are repeated."""
    rng = random.Random(8)
    rows = [("UNKNOWN" if i % 2 else f"T{rng.randrange(9)}", rng.randrange(0, 240),
             *[str(Decimal(centre) + Decimal(rng.randrange(8)) * Decimal("0.005")) for centre in ("-73.98", "40.75", "-0.018", "40.6")])
            for i in range(700)]
    rows += rows[:40]
    expected = {}
    for a in rows:
        match = any(a[0] != b[0] and abs(a[1] - b[1]) <= 10
                    and all(abs(Decimal(x) - Decimal(y)) <= Decimal("0.01") for x, y in zip(a[2:], b[2:])) for b in rows)
        trips, shareable = expected.get(a[1] // 60, (0, 0))
        expected[a[1] // 60] = (trips + 1, shareable + match)
    assert any(0 < shareable < trips for trips, shareable in expected.values())
    assert _shared(spark, tmp_path, rows) == expected


@pytest.mark.parametrize("other,shareable", [
    (("B", 60, "-73.98", "40.7", "1", "2"), 1),  # across the hour, exactly ten minutes
    (("B", 61, "-73.98", "40.7", "1", "2"), 0),
    (("A", 50, "-73.98", "40.7", "1", "2"), 0),  # the same taxi
    (("B", 60, "-73.99", "40.71", "0.99", "2.01"), 1),
    (("B", 60, "-73.98", "40.7", "1", "2.010000000000000000000000000001"), 0),
    (("B", 50, "-73.98", "40.7", "1", "0"), None),  # no usable place
    (("B", 50, "-73.98", None, "1", "2"), None)])
def test_limits_are_inclusive_and_exact(spark, tmp_path, other, shareable):
    found = _shared(spark, tmp_path, [("A", 50, "-73.98", "40.7", "1", "2"), other])
    assert sum(s for _, s in found.values()) == 2 * (shareable or 0)
    assert sum(t for t, _ in found.values()) == (1 if shareable is None else 2)


def test_only_trips_without_a_match_in_their_cell_are_compared_with_other_cells(spark, tmp_path):
    """A and B are close, but not within one of the cells in which all trips match. C is on its own."""
    found = _shared(spark, tmp_path, [("A", 1, "-73.9755", "40.7", "1.02", "2.02"), ("B", 9, "-73.9845", "40.7", "1.02", "2.02"),
                                      ("C", 9, "-73.9845", "40.9", "1.02", "2.02")])
    assert found == {0: (3, 2)}
    assert not any(ride.settled for ride in spark.read.parquet(str(tmp_path / "rides")).collect())
    assert [ride.medallion for ride in spark.read.parquet(str(tmp_path / "alone")).collect()] == ["C"]
