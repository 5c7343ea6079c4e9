"""Distributed validation of declared column rules and keys.

Every check returns rows of ``table_name, constraint_name, violations``, one per rule,
including rules with no violation, so a load can be judged (or refused) before it
publishes. Checks are aggregations and anti-joins: nothing is collected to the driver
except the final counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.schemas import FOREIGN_KEYS, PRIMARY_KEYS, WAREHOUSE_COLUMNS, WAREHOUSE_TABLES

REPORT_COLUMNS = ["table_name", "constraint_name", "violations"]

# Columns that may hold NULL (the two comment columns declared without NOT NULL).
NULLABLE = {"r_comment", "n_comment"}


def _long(table: str, wide: DataFrame, names: list[str]) -> DataFrame:
    """One row per rule from a one-row aggregate with one column per rule."""
    return wide.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("constraint_name"), F.col(f"`{n}`").alias("violations"))
                            for n in names])).alias("rule"),
    ).select("table_name", "rule.constraint_name", "rule.violations")


def column_checks(table: str, df: DataFrame, not_null: list[str], widths: dict[str, int]) -> DataFrame:
    """NULLs in NOT NULL columns and text longer than its declared width, in one pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"{c}_not_null") for c in not_null]
    aggs += [F.count_if(F.length(F.col(c)) > w).alias(f"{c}_length") for c, w in widths.items()]
    names = [f"{c}_not_null" for c in not_null] + [f"{c}_length" for c in widths]
    return _long(table, df.agg(*aggs), names)


def primary_key_check(table: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by two or more rows, plus rows with a NULL key part, in one pass."""
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    broken = F.when(has_null, F.col("n")).otherwise((F.col("n") > 1).cast("bigint"))
    return counts.agg(F.coalesce(F.sum(broken), F.lit(0)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_name"), "violations")


def foreign_key_check(table: str, child: DataFrame, child_cols: list[str], parent: DataFrame,
                      parent_cols: list[str]) -> DataFrame:
    """Child rows (all key parts non-NULL) without a parent row.

    Child keys are first counted per key value: rows sharing a key (the lines of one order)
    are combined on each executor before the shuffle, and the anti-join then runs on the
    already hash-partitioned counts.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols])
    # An anti-join ignores repeated parent keys, so the parent side needs no distinct (and
    # no extra shuffle).
    parent_keys = parent.select(*[F.col(p).alias(f"parent_{i}") for i, p in enumerate(parent_cols)])
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"parent_{i}") for i, c in enumerate(child_cols)])
    child_keys = (child.select(*child_cols).filter(complete)
                  .groupBy(*child_cols).agg(F.count(F.lit(1)).alias("child_rows")))
    orphans = child_keys.join(parent_keys, cond, "left_anti")
    return orphans.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("fk_" + "_".join(child_cols)).alias("constraint_name"),
        "violations")


def warehouse_integrity(t) -> DataFrame:
    """Violations of every not-null, width, primary-key and foreign-key rule of the eight
    warehouse tables; one row per rule."""
    parts = []
    for table in WAREHOUSE_TABLES:
        df = t[table]
        cols = WAREHOUSE_COLUMNS[table]
        not_null = [c for c, _, _, _ in cols if c not in NULLABLE]
        widths = {c: w for c, _, w, _ in cols if w is not None}
        parts.append(column_checks(table, df, not_null, widths))
        parts.append(primary_key_check(table, df, PRIMARY_KEYS[table]))
    for child, child_cols, parent, parent_cols in FOREIGN_KEYS:
        parts.append(foreign_key_check(child, t[child], child_cols, t[parent], parent_cols))
    return reduce(DataFrame.unionByName, parts)


def total_violations(report: DataFrame) -> int:
    """Sum of all violations in a report (one small aggregate)."""
    value = report.agg(F.sum("violations")).first()[0]
    return int(value or 0)
