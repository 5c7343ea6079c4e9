"""Order change feed: the grouped-aggregate fold against a brute-force replay of the feed,
hand-written cases, idempotence, and the published store."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators.upsert import ORDER_COLUMNS, apply_changes
from quarry.plans.orders import current_orders, init_order_store, merge_order_changes, settle_orders
from quarry.schemas import warehouse_schema
from tests.conftest import data_root
from tests.helpers import assert_same_rows

CHANGES = ("change_id long, o_orderkey long, op string, changed_at timestamp, o_custkey long, o_orderstatus string, "
           "o_totalprice decimal(15,2), o_orderdate date, o_orderpriority string, o_comment string")
CHANGE_COLUMNS = ["o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "o_comment"]


def replay(orders_rows, change_rows):
    """Apply the feed one change at a time, in (changed_at, change_id) order."""
    state: dict = {}
    for r in orders_rows:
        t = tuple(r[c] for c in ORDER_COLUMNS)
        rows = state.setdefault(r["o_orderkey"], [])
        if t not in rows:
            rows.append(t)
    unique = {}
    for c in change_rows:
        unique.setdefault(c["change_id"], c)
    for c in sorted(unique.values(), key=lambda c: (c["changed_at"], c["change_id"])):
        k = c["o_orderkey"]
        rows = state.get(k, [])
        if c["op"] == "I":
            clerk = min((r[6] for r in rows if r[6] is not None), default=None) if rows else None
            ship = min(r[7] for r in rows) if rows else 0
            state[k] = [(k, c["o_custkey"], c["o_orderstatus"], c["o_totalprice"], c["o_orderdate"],
                         c["o_orderpriority"], clerk, ship, c["o_comment"])]
        elif c["op"] == "D":
            state[k] = []
        elif c["op"] == "U" and rows:
            updated = []
            for r in rows:
                r = list(r)
                for i, col in enumerate(ORDER_COLUMNS):
                    if col in CHANGE_COLUMNS and c[col] is not None:
                        r[i] = c[col]
                updated.append(tuple(r))
            state[k] = updated
    return [r for rows in state.values() for r in rows]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fold_matches_replay(spark, scale):
    folder = os.path.join(data_root(), scale)
    orders = spark.read.parquet(f"{folder}/wh_orders.parquet")
    changes = spark.read.parquet(f"{folder}/order_updates.parquet")
    expected = replay(pq.read_table(f"{folder}/wh_orders.parquet").to_pylist(),
                      pq.read_table(f"{folder}/order_updates.parquet").to_pylist())
    result = apply_changes(orders, changes)
    assert_same_rows(result.collect(), expected)
    again = apply_changes(result, changes)
    assert_same_rows(again.collect(), expected)


def _change(cid, key, op, minute, **values):
    row = dict(change_id=cid, o_orderkey=key, op=op,
               changed_at=datetime.datetime(1998, 9, 1, 0, minute),
               o_custkey=None, o_orderstatus=None, o_totalprice=None, o_orderdate=None,
               o_orderpriority=None, o_comment=None)
    row.update(values)
    return row


def test_hand_cases(spark):
    day = datetime.date(1996, 1, 1)
    orders = spark.createDataFrame([
        (1, 10, "O", Decimal("5.00"), day, "1-URGENT", "Clerk#1", 1, "a"),
        (1, 10, "O", Decimal("5.00"), day, "1-URGENT", "Clerk#1", 1, "a"),
        (2, 20, "F", Decimal("6.00"), day, "2-HIGH", "Clerk#2", 0, "b"),
        (3, 30, "P", Decimal("7.00"), day, "3-MEDIUM", "Clerk#3", 2, "c"),
        (4, 40, "O", Decimal("8.00"), day, "4-NOT SPECIFIED", "Clerk#4", 0, "d"),
    ], "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice decimal(15,2), "
       "o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int, o_comment string")
    rows = [
        # a later update arriving first, then an earlier one: the later value wins
        _change(2, 1, "U", 5, o_comment="late-wins"),
        _change(1, 1, "U", 1, o_comment="early", o_totalprice=Decimal("9.00")),
        # delete then re-insert: clerk is not kept
        _change(3, 2, "D", 1),
        _change(4, 2, "I", 2, o_custkey=21, o_orderstatus="O", o_totalprice=Decimal("1.00"), o_orderdate=day,
                o_orderpriority="5-LOW", o_comment="new"),
        # insert over an existing key keeps clerk and ship priority
        _change(5, 3, "I", 1, o_custkey=31, o_orderstatus="O", o_totalprice=Decimal("2.00"), o_orderdate=day,
                o_orderpriority="5-LOW", o_comment="re"),
        # update and delete of an absent key do nothing; a redelivered change counts once
        _change(6, 9, "U", 1, o_comment="ghost"),
        _change(7, 8, "D", 1),
        _change(8, 4, "D", 3),
        _change(8, 4, "D", 3),
    ]
    changes = spark.createDataFrame(rows)
    got = {r.o_orderkey: r for r in apply_changes(orders, changes).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].o_comment == "late-wins" and got[1].o_totalprice == Decimal("9.00")
    assert got[2].o_clerk is None and got[2].o_shippriority == 0 and got[2].o_custkey == 21
    assert got[3].o_clerk == "Clerk#3" and got[3].o_shippriority == 2 and got[3].o_comment == "re"


def test_store_merges_in_parts_and_skips_applied(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.01")
    orders = spark.read.parquet(f"{folder}/wh_orders.parquet")
    changes = spark.read.parquet(f"{folder}/order_updates.parquet")
    store = init_order_store(spark, orders, str(tmp_path / "store"), "test_orders.orders")
    late_first = changes.filter("change_id % 3 = 0")
    merge_order_changes(spark, store, late_first)
    merge_order_changes(spark, store, changes)
    merge_order_changes(spark, store, changes)
    expected = apply_changes(orders, changes)
    assert_same_rows(current_orders(spark, store).collect(), expected.collect())
    settle_orders(spark, store)
    assert_same_rows(current_orders(spark, store).collect(), expected.collect())
    # A catalog that lost the table gets it back from the folders of the store.
    spark.sql("DROP VIEW test_orders.orders")
    store = init_order_store(spark, orders, store.base, store.table)
    assert_same_rows(current_orders(spark, store).collect(), expected.collect())


def test_merge_writes_only_changed_orders(spark, tmp_path):
    orders = spark.read.parquet(os.path.join(data_root(), "sf0.01", "wh_orders.parquet"))
    keys = [r[0] for r in orders.select("o_orderkey").distinct().orderBy("o_orderkey").limit(10).collect()]
    store = init_order_store(spark, orders, str(tmp_path / "store"), "test_orders.small_merges")
    for minute, op in enumerate("UD"):
        changes = spark.createDataFrame([_change(100 * minute + i, k, op, minute, o_comment="new" if op == "U" else None)
                                         for i, k in enumerate(keys)], CHANGES)
        merge_order_changes(spark, store, changes)
    written = dict(spark.table(store.changed).groupBy("merge").count().collect())
    assert written[2] == len(keys) and len(keys) < written[1] <= 4 * len(keys)
    assert current_orders(spark, store).where(F.col("o_orderkey").isin(keys)).isEmpty()


def test_merge_reads_only_the_parts_of_its_keys(spark, tmp_path):
    orders = spark.read.parquet(os.path.join(data_root(), "sf0.01", "wh_orders.parquet"))
    keys = sorted(r[0] for r in orders.select("o_orderkey").distinct().collect())
    store = init_order_store(spark, orders, str(tmp_path / "store"), "test_orders.parts", orders_per_part=100)
    merge_order_changes(spark, store, spark.createDataFrame([_change(k, k, "U", 1, o_comment="first") for k in keys], CHANGES))
    spoilt = 0
    for name in ("snapshot", "changelog"):
        files = list((tmp_path / "store" / name).rglob("part=*/*.parquet"))
        own = {f for f in files if keys[0] in pq.read_table(f, partitioning=None)["o_orderkey"].to_pylist()}
        assert len(own) == 1
        for file in set(files) - own:  # made unreadable for the test
            file.with_name(f".{file.name}.crc").unlink()
            file.write_bytes(b"not a table")
            spoilt += 1
    assert spoilt > 20
    changes = [_change(keys[0], keys[0], "U", 1, o_comment="first"), _change(-1, keys[0], "U", 2, o_orderstatus="X")]
    merge_order_changes(spark, store, spark.createDataFrame(changes, CHANGES))
    newest = spark.table(store.changed).where("merge = 2 AND present").collect()
    assert {(r.o_orderkey, r.o_comment, r.o_orderstatus) for r in newest} == {(keys[0], "first", "X")}


@pytest.mark.parametrize("folder", ["snapshot", "changelog"])
def test_store_survives_a_killed_first_write(spark, tmp_path, folder):
    day = datetime.date(1996, 1, 1)
    orders = spark.createDataFrame([(k, 10, "O", Decimal("5.00"), day, "1-URGENT", "Clerk#1", 1, "a") for k in (1, 2)],
                                   warehouse_schema("orders"))
    (tmp_path / "store" / folder / "_temporary" / "0").mkdir(parents=True)
    store = init_order_store(spark, orders, str(tmp_path / "store"), f"test_orders.killed_{folder}")
    assert current_orders(spark, store).count() == 2
    merge_order_changes(spark, store, spark.createDataFrame([_change(1, 1, "D", 1)], CHANGES))
    assert [r.o_orderkey for r in current_orders(spark, store).collect()] == [2]


def test_store_starts_empty_and_refuses_an_undivided_snapshot(spark, tmp_path):
    nothing = spark.createDataFrame([], warehouse_schema("orders"))
    insert = spark.createDataFrame([_change(1, 7, "I", 1, o_custkey=3)], CHANGES)
    store = init_order_store(spark, nothing, str(tmp_path / "empty"), "test_orders.empty")
    assert [r.o_orderkey for r in merge_order_changes(spark, store, insert).collect()] == [7]
    nothing.write.parquet(str(tmp_path / "flat" / "snapshot"))
    store = init_order_store(spark, nothing, str(tmp_path / "flat"), "test_orders.flat")
    with pytest.raises(ValueError, match="parts"):
        merge_order_changes(spark, store, insert)
