"""Applying order changes continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.orders import CHANGE_FIELDS, OrderStore, current_orders, merge_order_changes
from quarry.streaming.runner import arriving_files, run_to_end


def stream_order_changes(spark: SparkSession, source: str, store: OrderStore, checkpoint: str,
                         schema, max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Merge each micro-batch of arriving changes (Parquet files in ``source``) into the
    published orders table of ``store``.

    Each batch goes through :func:`quarry.plans.orders.merge_order_changes`, which skips
    change ids already applied and recomputes the touched keys from their full history, so
    late or redelivered changes, batch sizes and restarts do not change the result.
    """
    reader = arriving_files(spark, schema, max_files_per_trigger)
    changes = reader.parquet(source).select(*CHANGE_FIELDS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_order_changes(batch.sparkSession, store, batch)

    run_to_end(changes.writeStream.foreachBatch(merge), checkpoint, every)
    return current_orders(spark, store)
