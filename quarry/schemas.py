"""Declared schemas, column widths, not-null rules and keys of the trip and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
TRIP_MONEY = T.DecimalType(10, 2)

# Trip columns in file order, with the declared type of the typed trips table.
TRIP_COLUMNS = [
    ("medallion", T.StringType()),
    ("hack_license", T.StringType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("trip_time_in_secs", T.IntegerType()),
    ("trip_distance", TRIP_MONEY),
    ("pickup_longitude", T.StringType()),
    ("pickup_latitude", T.StringType()),
    ("dropoff_longitude", T.StringType()),
    ("dropoff_latitude", T.StringType()),
    ("payment_type", T.StringType()),
    ("fare_amount", TRIP_MONEY),
    ("surcharge", TRIP_MONEY),
    ("mta_tax", TRIP_MONEY),
    ("tip_amount", TRIP_MONEY),
    ("tolls_amount", TRIP_MONEY),
    ("total_amount", TRIP_MONEY),
]
TRIP_NAMES = [name for name, _ in TRIP_COLUMNS]
TRIPS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])
# The raw feed: the same 17 fields, all text, read by position.
TRIPS_RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in TRIP_NAMES])

# Declared text widths of the trips table.
TRIP_WIDTHS = {
    "medallion": 50,
    "hack_license": 50,
    "payment_type": 10,
    "pickup_longitude": 30,
    "pickup_latitude": 30,
    "dropoff_longitude": 30,
    "dropoff_latitude": 30,
}

# Warehouse tables: (column, type, declared width for text or None, nullable).
WAREHOUSE_COLUMNS: dict[str, list[tuple[str, T.DataType, int | None, bool]]] = {
    "region": [
        ("r_regionkey", T.IntegerType(), None, False),
        ("r_name", T.StringType(), 25, False),
        ("r_comment", T.StringType(), 152, True),
    ],
    "nation": [
        ("n_nationkey", T.IntegerType(), None, False),
        ("n_name", T.StringType(), 25, False),
        ("n_regionkey", T.IntegerType(), None, False),
        ("n_comment", T.StringType(), 152, True),
    ],
    "part": [
        ("p_partkey", T.LongType(), None, False),
        ("p_name", T.StringType(), 55, False),
        ("p_mfgr", T.StringType(), 25, False),
        ("p_brand", T.StringType(), 10, False),
        ("p_type", T.StringType(), 25, False),
        ("p_size", T.IntegerType(), None, False),
        ("p_container", T.StringType(), 10, False),
        ("p_retailprice", MONEY, None, False),
        ("p_comment", T.StringType(), 23, False),
    ],
    "supplier": [
        ("s_suppkey", T.LongType(), None, False),
        ("s_name", T.StringType(), 25, False),
        ("s_address", T.StringType(), 40, False),
        ("s_nationkey", T.IntegerType(), None, False),
        ("s_phone", T.StringType(), 15, False),
        ("s_acctbal", MONEY, None, False),
        ("s_comment", T.StringType(), 101, False),
    ],
    "partsupp": [
        ("ps_partkey", T.LongType(), None, False),
        ("ps_suppkey", T.LongType(), None, False),
        ("ps_availqty", T.IntegerType(), None, False),
        ("ps_supplycost", MONEY, None, False),
        ("ps_comment", T.StringType(), 199, False),
    ],
    "customer": [
        ("c_custkey", T.LongType(), None, False),
        ("c_name", T.StringType(), 25, False),
        ("c_address", T.StringType(), 40, False),
        ("c_nationkey", T.IntegerType(), None, False),
        ("c_phone", T.StringType(), 15, False),
        ("c_acctbal", MONEY, None, False),
        ("c_mktsegment", T.StringType(), 10, False),
        ("c_comment", T.StringType(), 117, False),
    ],
    "orders": [
        ("o_orderkey", T.LongType(), None, False),
        ("o_custkey", T.LongType(), None, False),
        ("o_orderstatus", T.StringType(), 1, False),
        ("o_totalprice", MONEY, None, False),
        ("o_orderdate", T.DateType(), None, False),
        ("o_orderpriority", T.StringType(), 15, False),
        ("o_clerk", T.StringType(), 15, False),
        ("o_shippriority", T.IntegerType(), None, False),
        ("o_comment", T.StringType(), 79, False),
    ],
    "lineitem": [
        ("l_orderkey", T.LongType(), None, False),
        ("l_partkey", T.LongType(), None, False),
        ("l_suppkey", T.LongType(), None, False),
        ("l_linenumber", T.IntegerType(), None, False),
        ("l_quantity", MONEY, None, False),
        ("l_extendedprice", MONEY, None, False),
        ("l_discount", MONEY, None, False),
        ("l_tax", MONEY, None, False),
        ("l_returnflag", T.StringType(), 1, False),
        ("l_linestatus", T.StringType(), 1, False),
        ("l_shipdate", T.DateType(), None, False),
        ("l_commitdate", T.DateType(), None, False),
        ("l_receiptdate", T.DateType(), None, False),
        ("l_shipinstruct", T.StringType(), 25, False),
        ("l_shipmode", T.StringType(), 10, False),
        ("l_comment", T.StringType(), 44, False),
    ],
}

# Load order: parents before children.
WAREHOUSE_TABLES = ["region", "nation", "part", "supplier", "partsupp", "customer", "orders", "lineitem"]

# Where each warehouse table is stored in a folder of Parquet tables.
WAREHOUSE_FILES = {
    "region": "wh_region",
    "nation": "wh_nation",
    "part": "wh_part",
    "supplier": "wh_supplier",
    "partsupp": "partsupp",
    "customer": "wh_customer",
    "orders": "wh_orders",
    "lineitem": "wh_lineitem",
}

# Primary keys; orders gets one because lineitem refers to it.
PRIMARY_KEYS = {
    "region": ["r_regionkey"],
    "nation": ["n_nationkey"],
    "part": ["p_partkey"],
    "supplier": ["s_suppkey"],
    "partsupp": ["ps_partkey", "ps_suppkey"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey", "l_linenumber"],
}

# Foreign keys: (child table, child columns, parent table, parent columns).
FOREIGN_KEYS = [
    ("nation", ["n_regionkey"], "region", ["r_regionkey"]),
    ("supplier", ["s_nationkey"], "nation", ["n_nationkey"]),
    ("customer", ["c_nationkey"], "nation", ["n_nationkey"]),
    ("partsupp", ["ps_suppkey"], "supplier", ["s_suppkey"]),
    ("partsupp", ["ps_partkey"], "part", ["p_partkey"]),
    ("orders", ["o_custkey"], "customer", ["c_custkey"]),
    ("lineitem", ["l_orderkey"], "orders", ["o_orderkey"]),
    ("lineitem", ["l_partkey", "l_suppkey"], "partsupp", ["ps_partkey", "ps_suppkey"]),
]


def warehouse_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, nullable) for c, t, _, nullable in WAREHOUSE_COLUMNS[table]])


def warehouse_names(table: str) -> list[str]:
    return [c for c, _, _, _ in WAREHOUSE_COLUMNS[table]]
