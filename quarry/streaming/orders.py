"""Completed orders filtered from a watched folder of order JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.streaming.sources import apply_trigger


def completed_orders(orders: DataFrame, status: str = "COMPLETE") -> DataFrame:
    """Rows whose status equals ``status`` exactly (case-sensitive, untrimmed)."""
    return orders.where(F.col("order_status") == status)


def start_completed_orders(orders: DataFrame, out_dir: str, checkpoint: str,
                           trigger: dict | None = None):
    """Append matching rows as JSON files; the file sink's log makes each row appear once."""
    writer = (completed_orders(orders).writeStream.outputMode("append").format("json")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()
