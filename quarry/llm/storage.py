"""Intermediate tables that outlive lost executors, sizes that plans depend on, and columns that only pass through."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import file_system, new_run_folder

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ASIDE = "columns set aside"
# Folders that ``stored`` wrote, for each open ``scratch_removed`` block.
_scratch: list[list[str]] = []


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Within this block, each finished job's shuffle files are deleted at once."""
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEAN_UP)
        else:
            spark.conf.set(CLEAN_UP, before)


@contextmanager
def scratch_removed(spark: SparkSession):
    """Delete at the end of this block what ``stored`` wrote in it. Results that read it must be stored before, by an outer
    block."""
    _scratch.append([])
    try:
        yield
    finally:
        for folder in _scratch.pop():
            fs, path = file_system(spark, folder)
            fs.delete(path, True)


def stored(frame: DataFrame, purpose: str, scratch: bool = True) -> DataFrame:
    """Write a table below the cluster's shared folder and read it back, which cuts the
    lineage: a lost executor costs no earlier stage. Without ``scratch``, it outlives ``scratch_removed``."""
    spark = frame.sparkSession
    folder = new_run_folder(spark, purpose)
    if _scratch and scratch:
        _scratch[-1].append(folder)
    with shuffles_removed(spark):
        frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def group_count(frame: DataFrame, size: Column, group_size: int) -> int:
    """How many groups of about ``group_size`` the table makes, by the sum of ``size``."""
    total = frame.agg(F.sum(size)).first()[0] or 0
    return max(1, -(-int(total) // group_size))


def without(frame: DataFrame, *names: str) -> DataFrame:
    """The table without columns that an operator is about to add (names ignore case)."""
    taken = {name.lower() for name in names}
    return frame.select(*(frame[f"`{c}`"] for c in frame.columns if c.lower() not in taken))


def beside_others(docs: DataFrame, used: tuple[str, ...], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator to the columns that it uses, while all others are set aside in one.

    So the operator's working columns can't clash with any of them. Those that it adds in the end come last, and replace
    columns of the same name.
    """
    others = [c for c in docs.columns if c.lower() not in used]
    given = without(docs, *others)
    if others:
        given = docs.select(*(docs[f"`{c}`"] for c in given.columns), F.struct(*(docs[f"`{c}`"] for c in others)).alias(ASIDE))
    result = operator(given)
    added = [c for c in result.columns if c not in given.columns]
    kept = [F.col(f"`{ASIDE}`.`{c}`") if c in others else F.col(f"`{c}`") for c in without(docs, *added).columns]
    return result.select(*kept, *(F.col(f"`{c}`") for c in added))


def carrying(*used: str):
    """Make an operator on ``docs``, its first argument, carry all columns but the ``used`` ones untouched."""
    def decorate(operator):
        @wraps(operator)
        def carried(docs: DataFrame, *args, **kwargs) -> DataFrame:
            return beside_others(docs, used, lambda given: operator(given, *args, **kwargs))
        return carried
    return decorate


def schema_with(frame: DataFrame, fields: str) -> StructType:
    """The table's schema followed by more fields, given as in DDL."""
    return StructType([*frame.schema.fields, *StructType.fromDDL(fields).fields])
