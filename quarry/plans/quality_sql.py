"""Expected-result SQL for the validation reports, written for DuckDB over the Parquet tables
registered as views under their file names."""

from __future__ import annotations

from quarry.operators.integrity import NULLABLE
from quarry.plans.trips_sql import LOADED_TRIPS_SQL, number_sql, present_sql, time_sql
from quarry.schemas import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    TRIP_NAMES,
    TRIP_WIDTHS,
    WAREHOUSE_COLUMNS,
    WAREHOUSE_FILES,
    WAREHOUSE_TABLES,
)


def _integrity_sql() -> str:
    parts = []
    for table in WAREHOUSE_TABLES:
        src = WAREHOUSE_FILES[table]
        for col, _, width, _ in WAREHOUSE_COLUMNS[table]:
            if col not in NULLABLE:
                parts.append(f"SELECT '{table}' AS table_name, '{col}_not_null' AS constraint_name, "
                             f"count(*) FILTER (WHERE {col} IS NULL) AS violations FROM {src}")
        for col, _, width, _ in WAREHOUSE_COLUMNS[table]:
            if width is not None:
                parts.append(f"SELECT '{table}', '{col}_length', count(*) FILTER (WHERE length({col}) > {width}) FROM {src}")
        key = PRIMARY_KEYS[table]
        keys = ", ".join(key)
        null_any = " OR ".join(f"{c} IS NULL" for c in key)
        parts.append(
            f"SELECT '{table}', 'primary_key', "
            f"(SELECT count(*) FROM (SELECT {keys} FROM {src} WHERE NOT ({null_any}) GROUP BY {keys} HAVING count(*) > 1) r)"
            f" + (SELECT count(*) FROM {src} WHERE {null_any})")
    for child, child_cols, parent, parent_cols in FOREIGN_KEYS:
        c_src, p_src = WAREHOUSE_FILES[child], WAREHOUSE_FILES[parent]
        complete = " AND ".join(f"c.{c} IS NOT NULL" for c in child_cols)
        match = " AND ".join(f"p.{p} = c.{c}" for c, p in zip(child_cols, parent_cols))
        parts.append(f"SELECT '{child}', 'fk_{'_'.join(child_cols)}', count(*) FROM {c_src} c "
                     f"WHERE {complete} AND NOT EXISTS (SELECT 1 FROM {p_src} p WHERE {match})")
    return "\nUNION ALL\n".join(parts)


WAREHOUSE_INTEGRITY_SQL = _integrity_sql()

TRIP_COLUMN_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT 'trips' AS table_name, '{c}_length' AS constraint_name, "
    f"count(*) FILTER (WHERE length({c}) > {w}) AS violations FROM loaded"
    for c, w in TRIP_WIDTHS.items()
)
TRIP_COLUMN_CHECK_SQL = f"WITH loaded AS ({LOADED_TRIPS_SQL})\n" + TRIP_COLUMN_CHECK_SQL


def _quality_sql() -> str:
    parts = []
    for c in TRIP_NAMES:
        missing = f"({present_sql(c)}) IS NULL"
        if c in ("pickup_datetime", "dropoff_datetime"):
            invalid = f"(NOT {missing} AND ({time_sql(c)}) IS NULL)"
        elif c == "trip_time_in_secs":
            invalid = f"(NOT {missing} AND ({number_sql(c, 8, 0)}) IS NULL)"
        elif c in ("trip_distance", "fare_amount", "surcharge", "mta_tax",
                                                 "tip_amount", "tolls_amount", "total_amount"):
            invalid = f"(NOT {missing} AND ({number_sql(c)}) IS NULL)"
        else:
            invalid = "false"
        if c in ("medallion", "hack_license", "payment_type"):
            defaulted = missing
        elif c in ("pickup_datetime", "dropoff_datetime", "fare_amount", "trip_distance"):
            defaulted = f"({missing} OR {invalid})"
        else:
            defaulted = "false"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {missing}) AS missing, "
                     f"count(*) FILTER (WHERE {invalid}) AS invalid, count(*) FILTER (WHERE {defaulted}) AS defaulted "
                     f"FROM taxi_trips_raw")
    return "\nUNION ALL\n".join(parts)


TRIP_LOAD_QUALITY_SQL = _quality_sql()

TRIP_EXACT_DUPLICATES_SQL = (
    f"SELECT {', '.join(TRIP_NAMES)}, count(*) AS copies FROM taxi_trips_raw "
    f"GROUP BY ALL HAVING count(*) > 1"
)


def _load_report_sql() -> str:
    """The integrity rules over tables loaded from text, where empty text loads as ''."""
    sql = WAREHOUSE_INTEGRITY_SQL
    ctes = []
    for table in WAREHOUSE_TABLES:
        src = WAREHOUSE_FILES[table]
        cols = []
        for col, dtype, _, _ in WAREHOUSE_COLUMNS[table]:
            cols.append(f"coalesce({col}, '') AS {col}" if dtype.typeName() == "string" else col)
        ctes.append(f"loaded_{src} AS (SELECT {', '.join(cols)} FROM {src})")
        sql = sql.replace(f" FROM {src}", f" FROM loaded_{src}")
    return "WITH " + ",\n".join(ctes) + "\n" + sql


WAREHOUSE_LOAD_REPORT_SQL = _load_report_sql()


def _outcomes_sql() -> str:
    """Outcome of every row of the eight tables, parents first; ``judged_<table>`` numbers equal rows by ``copy``."""
    ctes = []
    for table in WAREHOUSE_TABLES:
        src = WAREHOUSE_FILES[table]
        columns = WAREHOUSE_COLUMNS[table]
        names = ", ".join(c for c, _, _, _ in columns)
        is_null = " OR ".join(f"{c} IS NULL" for c, _, _, _ in columns if c not in NULLABLE)
        too_long = " OR ".join(f"length({c}) > {w}" for c, _, w, _ in columns if w is not None)
        key = PRIMARY_KEYS[table]
        same_key = " AND ".join(f"v.{c} = r.{c}" for c in key)
        orphan = " OR ".join(
            f"NOT EXISTS (SELECT 1 FROM published_{parent} p WHERE "
            + " AND ".join(f"p.{p} = r.{c}" for c, p in zip(child_cols, parent_cols)) + ")"
            for child, child_cols, parent, parent_cols in FOREIGN_KEYS if child == table) or "false"
        ctes.append(f"variants_{table} AS (SELECT {', '.join(key)}, count(*) AS variants "
                    f"FROM (SELECT DISTINCT {names} FROM {src}) GROUP BY {', '.join(key)})")
        ctes.append(f"numbered_{table} AS (SELECT *, row_number() OVER (PARTITION BY {names}) AS copy FROM {src})")
        ctes.append(
            f"judged_{table} AS (SELECT r.*, CASE WHEN {is_null} THEN 'null_column' WHEN {too_long} THEN 'too_long' "
            f"WHEN (SELECT max(variants) FROM variants_{table} v WHERE {same_key}) > 1 THEN 'key_conflict' "
            f"WHEN copy > 1 THEN 'repeated_row' WHEN {orphan} THEN 'orphan' ELSE 'published' END AS outcome "
            f"FROM numbered_{table} r)")
        ctes.append(f"published_{table} AS (SELECT {names} FROM judged_{table} WHERE outcome = 'published')")
    return "WITH " + ",\n".join(ctes)


WAREHOUSE_OUTCOMES_CTE = _outcomes_sql()

CONSISTENT_PUBLISH_SQL = WAREHOUSE_OUTCOMES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, o.outcome, count(j.outcome) AS rows FROM (VALUES ('null_column'), ('too_long'), "
    f"('key_conflict'), ('repeated_row'), ('orphan'), ('published')) o(outcome) "
    f"LEFT JOIN judged_{table} j ON j.outcome = o.outcome GROUP BY o.outcome"
    for table in WAREHOUSE_TABLES)

SALES_MART_SQL = WAREHOUSE_OUTCOMES_CTE + """
SELECT l_orderkey, l_linenumber, o_orderdate, o_orderpriority, l_shipdate, l_shipmode, o_custkey, c_mktsegment,
       cn.n_name AS cust_nation, cr.r_name AS cust_region, l_partkey, p_brand, p_type, l_suppkey,
       sn.n_name AS supp_nation, sr.r_name AS supp_region, l_quantity,
       CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(38,4)) AS revenue,
       CAST(l_extendedprice * (1 - l_discount) * (1 + l_tax) AS DECIMAL(38,6)) AS charge,
       CAST(l_extendedprice * (1 - l_discount) - ps_supplycost * l_quantity AS DECIMAL(38,4)) AS profit
FROM published_lineitem
JOIN published_orders ON l_orderkey = o_orderkey
JOIN published_customer ON o_custkey = c_custkey
JOIN published_nation cn ON c_nationkey = cn.n_nationkey
JOIN published_region cr ON cn.n_regionkey = cr.r_regionkey
JOIN published_partsupp ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
JOIN published_part ON ps_partkey = p_partkey
JOIN published_supplier ON ps_suppkey = s_suppkey
JOIN published_nation sn ON s_nationkey = sn.n_nationkey
JOIN published_region sr ON sn.n_regionkey = sr.r_regionkey
"""

STOCK_ALLOCATION_SQL = WAREHOUSE_OUTCOMES_CTE + """,
open_lines AS (SELECT l.*, greatest(l_quantity, 0) AS wanted, greatest(ps_availqty, 0) AS available,
  sum(greatest(l_quantity, 0)) OVER (PARTITION BY l_partkey, l_suppkey ORDER BY o_orderdate, l_orderkey, l_linenumber
                                     ROWS UNBOUNDED PRECEDING) AS taken
  FROM published_lineitem l JOIN published_orders ON l_orderkey = o_orderkey
  JOIN published_partsupp ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey WHERE l_linestatus = 'O')
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity,
       CAST(greatest(0, least(wanted, available - taken + wanted)) AS DECIMAL(15,2)) AS allocated,
       bool_and(taken <= available OR wanted = 0) OVER (PARTITION BY l_orderkey) AS order_ready
FROM open_lines
"""
