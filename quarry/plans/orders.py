"""The published orders table, kept current from the order change feed.

A store below ``base`` holds:

* ``snapshot`` - the orders the feed starts from, written once and never touched again;
* ``changelog`` - every distinct change applied so far (the record of applied change ids);
* ``changed`` - for each merge, the current rows of the orders that it changed.

The snapshot and the change log are split into the same parts by a hash of the order key, in folders
``part=<number>``. A merge reads only the parts that its changes fall into, and lists no others.

The catalog has the name ``table`` as a view: the settled orders (``<table>_settled``, at first the
snapshot) without those changed since, and the newest rows of the changed ones
(``<table>_changed``, one partition a merge). So a merge writes only the orders it changes,
however large the table is. :func:`settle_orders` folds the changed orders in from time to time.

A merge becomes visible in one catalog change. A crash before it leaves the old content, and a
rerun reproduces the same new content: no change is lost or applied twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.upsert import KEY, ORDER_COLUMNS, apply_changes, distinct_changes
from quarry.schemas import warehouse_schema
from quarry.session import file_system
from quarry.sources.catalog import create_namespace, drop_relation, table_exists

CHANGE_FIELDS = ["change_id", "o_orderkey", "op", "changed_at", "o_custkey", "o_orderstatus",
                 "o_totalprice", "o_orderdate", "o_orderpriority", "o_comment"]
ORDERS_PER_PART = 2_000_000


@dataclass(frozen=True)
class OrderStore:
    base: str
    table: str

    @property
    def snapshot(self) -> str:
        return f"{self.base}/snapshot"

    @property
    def changelog(self) -> str:
        return f"{self.base}/changelog"

    @property
    def settled(self) -> str:
        return f"{self.table}_settled"

    @property
    def changed(self) -> str:
        return f"{self.table}_changed"


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ever finished; a killed one leaves no success mark."""
    fs, mark = file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(mark)


def _typed_orders(orders: DataFrame) -> DataFrame:
    return orders.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in warehouse_schema("orders").fields])


def _part_of_key(parts: int) -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(parts)).cast("int")


def _part_count(spark: SparkSession, store: OrderStore) -> int:
    """How many parts the store has: its snapshot lies in a folder ``parts=<count>``, unless it is empty."""
    fs, pattern = file_system(spark, f"{store.snapshot}/parts=*")
    found = fs.globStatus(pattern)
    if not found and fs.globStatus(file_system(spark, f"{store.snapshot}/*.parquet")[1]):
        raise ValueError(f"{store.snapshot} isn't split into parts; create the store anew")
    return int(found[0].getPath().getName().split("=")[1]) if found else 1


def _read_parts(spark: SparkSession, folder: str, parts: list[int], schema: StructType) -> DataFrame:
    """The rows in the folders ``part=<number>`` below ``folder``. A part without rows has none."""
    fs, pattern = file_system(spark, f"{folder}/part={{{','.join(map(str, parts))}}}")
    paths = [found.getPath().toString() for found in fs.globStatus(pattern) or []]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def init_order_store(spark: SparkSession, orders: DataFrame, base: str, table: str,
                     orders_per_part: int = ORDERS_PER_PART) -> OrderStore:
    """Create the store from a starting orders table (exact repeats collapsed) and publish it.

    A new store publishes its snapshot, even over a table of the same name left by an
    earlier store; reopening an existing store keeps its latest published state, and restores it
    from the change log where the catalog has lost it. A new store gets a part for every ``orders_per_part`` rows.
    """
    store = OrderStore(base, table)
    created = not _complete(spark, store.snapshot)
    if created:
        parts = -(-orders.count() // orders_per_part) or 1
        placed = _typed_orders(orders).withColumns({"parts": F.lit(parts), "part": _part_of_key(parts)})
        placed.repartition("part").distinct().write.mode("overwrite").partitionBy("parts", "part").parquet(store.snapshot)
    if created or not table_exists(spark, table):
        _declare(spark, store)
        if _complete(spark, store.changelog):
            log = spark.read.parquet(store.changelog).drop("part")
            _publish_keys(spark, store, log.select(KEY).distinct(), log, spark.table(store.settled))
    return store


def _declare(spark: SparkSession, store: OrderStore) -> None:
    create_namespace(spark, store.table)
    for name in (store.table, store.settled, store.changed):
        drop_relation(spark, name)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in warehouse_schema("orders").fields)
    spark.sql(f"CREATE TABLE {store.settled} ({columns}) USING parquet "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{store.snapshot}'")
    spark.sql(f"CREATE TABLE {store.changed} ({columns}, present boolean, merge int) USING parquet "
              f"PARTITIONED BY (merge) LOCATION '{store.base}/changed'")
    names = ", ".join(ORDER_COLUMNS)
    spark.sql(f"""
        CREATE VIEW {store.table} AS
        WITH newest AS (SELECT {KEY} AS changed_key, max(merge) AS newest_merge FROM {store.changed} GROUP BY {KEY})
        SELECT {names} FROM {store.settled} LEFT ANTI JOIN newest ON {KEY} = changed_key
        UNION ALL
        SELECT {names} FROM {store.changed} JOIN newest ON {KEY} <=> changed_key AND merge = newest_merge
        WHERE present""")


def _merges(spark: SparkSession, store: OrderStore) -> list[int]:
    """Numbers of the merges since the orders were last settled."""
    return [int(row[0].split("=", 1)[1]) for row in spark.sql(f"SHOW PARTITIONS {store.changed}").collect()]


def _publish_keys(spark: SparkSession, store: OrderStore, touched: DataFrame, history: DataFrame, snapshot: DataFrame) -> None:
    """Compute the orders with the ``touched`` keys from the snapshot and all their changes, and
    publish them. A row that isn't present marks each key, so deleted orders disappear."""
    start = snapshot.join(touched, KEY, "left_semi")
    rows = apply_changes(start, history).withColumn("present", F.lit(True))
    marks = touched.select(KEY, F.lit(False).alias("present"))
    folder = f"{store.base}/changed/{uuid.uuid4().hex}"
    rows.unionByName(marks, allowMissingColumns=True).write.parquet(folder)
    merge = max(_merges(spark, store), default=0) + 1
    spark.sql(f"ALTER TABLE {store.changed} ADD PARTITION (merge={merge}) LOCATION '{folder}'")


def current_orders(spark: SparkSession, store: OrderStore) -> DataFrame:
    """The published orders. The tables are refreshed first: a stream publishes from its own
    session, and this session may still hold the previous partition listing."""
    for name in (store.settled, store.changed):
        spark.catalog.refreshTable(name)
    return spark.table(store.table)


def merge_order_changes(spark: SparkSession, store: OrderStore, changes: DataFrame) -> DataFrame:
    """Apply the changes not applied before and publish the orders they touch; returns the
    published orders.

    The new changes are written to a staging folder first: that fixes them (the change log
    grows later in this function) and cuts the lineage of a long-running stream. Copies of a change have
    its key, so those applied before lie in the parts that are read.
    """
    changes = changes.select(*CHANGE_FIELDS)
    count = _part_count(spark, store)
    parts = [row[0] for row in changes.select(_part_of_key(count)).distinct().collect()]
    log = _read_parts(spark, store.changelog, parts, changes.schema)
    new = distinct_changes(changes).join(log.select("change_id"), "change_id", "left_anti")
    staged = f"{store.base}/incoming/{uuid.uuid4().hex}"
    new.write.parquet(staged)
    fresh = spark.read.schema(new.schema).parquet(staged)
    if not fresh.isEmpty():
        touched = fresh.select(KEY).distinct()
        snapshot = _read_parts(spark, f"{store.snapshot}/parts={count}", parts, warehouse_schema("orders"))
        _publish_keys(spark, store, touched, log.join(touched, KEY, "left_semi").unionByName(fresh), snapshot)
        placed = fresh.withColumn("part", _part_of_key(count)).repartition("part")
        placed.write.mode("append").partitionBy("part").parquet(store.changelog)
    return current_orders(spark, store)


def settle_orders(spark: SparkSession, store: OrderStore) -> None:
    """Fold the changed orders into the settled ones: reads get cheaper, and nothing else changes.

    The settled table is switched to its new folder first. Until the changed orders are dropped
    after it, the view shows the same rows from there. Don't run it beside a merge.
    """
    merges = _merges(spark, store)
    if merges:
        folder = f"{store.base}/settled/{uuid.uuid4().hex}"
        current_orders(spark, store).write.parquet(folder)
        spark.sql(f"ALTER TABLE {store.settled} SET LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {store.changed} DROP " + ", ".join(f"PARTITION (merge={m})" for m in merges))
