"""Loading the warehouse from pipe-delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.integrity import total_violations, warehouse_integrity
from quarry.schemas import WAREHOUSE_TABLES, warehouse_schema
from quarry.sources.catalog import create_namespace, fresh_location, point_table
from quarry.sources.tables import Tables

TRAILING_FIELD = "_trailing"


def delimited_schema(table: str, trailing_delimiter: bool = True) -> T.StructType:
    """The read schema of a table's text file: its declared columns (all nullable), plus a
    spare last field that absorbs a trailing delimiter."""
    schema = warehouse_schema(table)
    read_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    if trailing_delimiter:
        read_schema = read_schema.add(TRAILING_FIELD, T.StringType(), True)
    return read_schema


DELIMITED_OPTIONS = {
    "sep": "|",
    "quote": "\u0000",
    "escape": "\u0000",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def conform_delimited(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Declared columns in order; empty text fields as ``''``; ``keep`` columns pass through."""
    cols = []
    for f in warehouse_schema(table).fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(f.name))
    return df.select(*cols, *keep)


def load_delimited(spark: SparkSession, path: str, table: str, header: bool = True,
                   trailing_delimiter: bool = True) -> DataFrame:
    """Read one warehouse table from pipe-delimited, unquoted text by position.

    Fields get the table's declared types; a malformed number or date fails the read
    (``FAILFAST``). With ``header`` the first line of each file is skipped. A trailing
    ``|`` is absorbed by a spare last field. Empty text fields load as ``''``; empty fields
    of other types load as NULL.
    """
    df = (spark.read.schema(delimited_schema(table, trailing_delimiter))
          .options(**DELIMITED_OPTIONS)
          .option("header", str(header).lower())
          .csv(path))
    return conform_delimited(df, table)


class LoadRejected(RuntimeError):
    """Raised by a strict load when the staged tables break a declared rule."""


def load_warehouse(spark: SparkSession, files: dict[str, str], namespace: str, base: str,
                   strict: bool = False, header: bool = True, trailing_delimiter: bool = True) -> DataFrame:
    """Load the eight warehouse tables, validate them, and publish them.

    1. Each file is parsed once and written to a fresh staging folder below ``base``.
    2. The validation report (not-null, widths, primary and foreign keys) is computed from
       the staged Parquet folders, with no second parse of the text.
    3. ``strict`` raises :class:`LoadRejected` on any violation before anything is published.
    4. Publishing drops and recreates each catalog table over its staged folder: no rows are
       copied again.

    Returns the validation report, one row per rule.
    """
    staged: dict[str, str] = {}
    for table in WAREHOUSE_TABLES:
        location = fresh_location(base, f"{namespace}.{table}")
        load_delimited(spark, files[table], table, header, trailing_delimiter).write.parquet(location)
        staged[table] = location
    frames = Tables({table: spark.read.parquet(path) for table, path in staged.items()})
    report = warehouse_integrity(frames).cache()
    if strict and total_violations(report) > 0:
        raise LoadRejected("warehouse load has rule violations; nothing was published")
    create_namespace(spark, f"{namespace}.x")
    for table in WAREHOUSE_TABLES:
        name = f"{namespace}.{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        point_table(spark, name, staged[table])
    return report
