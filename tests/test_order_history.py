"""Order histories against a replay of the feed, one change at a time."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quarry.operators.history import order_history
from quarry.operators.upsert import KEY, ORDER_COLUMNS, apply_changes
from tests.conftest import data_root
from tests.helpers import as_multiset, assert_same_rows
from tests.test_orders import CHANGES, replay

D = Decimal
ORDERS = ("o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice decimal(15,2), o_orderdate date, "
          "o_orderpriority string, o_clerk string, o_shippriority int, o_comment string")


def replayed_history(orders, changes):
    """Periods of every order by replaying its changes up to each moment."""
    by_key: dict = {}
    for row in orders:
        by_key.setdefault(row[KEY], ([], []))[0].append(row)
    for row in changes:
        by_key.setdefault(row[KEY], ([], []))[1].append(row)
    out = []
    for start, feed in by_key.values():
        state, since = replay(start, []), None
        seen = []
        for at, together in groupby(sorted(feed, key=lambda c: c["changed_at"]), key=lambda c: c["changed_at"]):
            seen += together
            after = replay(start, seen)
            if as_multiset(after) != as_multiset(state):
                out += [(*row, since, at) for row in state]
                state, since = after, at
        out += [(*row, since, None) for row in state]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_history_matches_replay(spark, scale):
    folder = os.path.join(data_root(), scale)
    orders = spark.read.parquet(f"{folder}/wh_orders.parquet")
    changes = spark.read.parquet(f"{folder}/order_updates.parquet")
    history = order_history(orders, changes).cache()
    assert_same_rows(history.collect(), replayed_history(orders.collect(), changes.collect()))
    assert_same_rows(history.where("valid_to IS NULL").select(*ORDER_COLUMNS).collect(),
                     apply_changes(orders, changes).collect())


def _at(day, hour=0):
    return datetime.datetime(1998, 9, day, hour)


def _change(change_id, op, at, status=None, price=None):
    return (change_id, 1, op, at, 7 if op == "I" else None, status, price, None, None, None)


def test_periods_begin_only_where_something_changes(spark):
    day = datetime.date(1998, 1, 1)
    rows = [(1, 7, "O", D("5.00"), day, "p", "k", 0, "c"), (1, 7, "O", D("6.00"), day, "p", "k", 0, "c")]
    feed = [_change(1, "U", _at(1), status="O"),  # both rows have it already
            _change(2, "U", _at(2), price=D("6.00")),  # the rows become equal
            _change(3, "U", _at(2, 1), price=D("6.00")),
            _change(4, "D", _at(3)), _change(5, "I", _at(3), status="O"),  # deleted and inserted at once
            _change(6, "D", _at(4)), _change(7, "U", _at(5), status="F"), _change(8, "I", _at(6), status="F")]
    orders, changes = spark.createDataFrame(rows, ORDERS), spark.createDataFrame(feed, CHANGES)
    history = order_history(orders, changes)
    assert_same_rows(history.collect(), replayed_history(orders.collect(), changes.collect()))
    spans = sorted({(r.valid_from, r.valid_to) for r in history.collect()}, key=str)
    assert spans == sorted([(None, _at(2)), (_at(2), _at(3)), (_at(3), _at(4)), (_at(6), None)], key=str)


def test_order_that_changes_all_the_time(spark):
    """Half of all changes belong to one order; no day of them is larger than that day."""
    hot = spark.range(4000).select(
        F.col("id").alias("change_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias(KEY), F.lit("U").alias("op"),
        (F.lit(_at(1)) + F.make_dt_interval(mins=F.col("id").cast("int") * 10)).alias("changed_at"), F.lit(None).cast("long").alias("o_custkey"),
        F.when(F.col("id") % 6 == 0, "F").when(F.col("id") % 6 == 2, "O").alias("o_orderstatus"),
        F.lit(None).cast("decimal(15,2)").alias("o_totalprice"), F.lit(None).cast("date").alias("o_orderdate"),
        F.lit(None).cast("string").alias("o_orderpriority"), F.lit(None).cast("string").alias("o_comment"))
    orders = spark.createDataFrame([(1, 7, "O", D("5.00"), datetime.date(1998, 1, 1), "p", "k", 0, "c")], ORDERS)
    periods = order_history(orders, hot).orderBy(F.asc_nulls_first("valid_from")).collect()
    assert [p.o_orderstatus for p in periods] == ["O", "F"] * (len(periods) // 2) + ["O"] * (len(periods) % 2)
    assert all(a.valid_to == b.valid_from for a, b in zip(periods, periods[1:])) and len(periods) == 1334 + 1
