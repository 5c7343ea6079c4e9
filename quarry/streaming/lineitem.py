"""Streaming aggregate over arriving lineitem rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.decimals import net_price
from quarry.schemas import warehouse_schema
from quarry.streaming.runner import arriving_files, latest_snapshot, run_to_end, snapshot_writer


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Net revenue and line count per ship date."""
    return lines.groupBy("l_shipdate").agg(F.count(F.lit(1)).alias("lines"),
                                           F.sum(net_price()).alias("revenue"))


def stream_daily_revenue(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Net revenue and lines per ship date, kept current as lineitem Parquet files arrive in
    ``source``. Late rows update their date; state is one row per date, kept in the
    checkpoint."""
    reader = arriving_files(spark, warehouse_schema("lineitem"), max_files_per_trigger)
    writer = (daily_revenue(reader.parquet(source)).writeStream.outputMode("complete")
              .foreachBatch(snapshot_writer(spark, out)))
    run_to_end(writer, checkpoint, every)
    return latest_snapshot(spark, out)
