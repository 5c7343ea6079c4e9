"""Lazy access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.schemas import WAREHOUSE_FILES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write to a new folder and read back: the work is done once, survives lost executors, and its size is known."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class TableFolder:
    """Maps a table name to its DataFrame, reading each table on first use.

    Warehouse tables can be asked for by their logical name (``lineitem``) or file name
    (``wh_lineitem``). Reads are lazy DataFrames, so only the columns and row groups a plan
    needs are scanned.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        name = WAREHOUSE_FILES.get(name, name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]


class Tables:
    """A set of in-memory DataFrames addressed like :class:`TableFolder` (used by tests and
    by jobs that produce tables on the fly)."""

    def __init__(self, frames: dict[str, DataFrame]):
        self._frames = {WAREHOUSE_FILES.get(k, k): v for k, v in frames.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[WAREHOUSE_FILES.get(name, name)]
