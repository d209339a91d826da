"""Streams of card transactions: running card totals, hourly fraud windows and dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import utc_instant, wall_clock_hour
from quarry.sources.versions import SnapshotWriter, read_latest
from quarry.streaming.sources import apply_trigger, drop_redeliveries


def card_running_totals(txns: DataFrame) -> DataFrame:
    """Per card: delivered rows, summed amount and frauds (repeats included)."""
    return txns.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amt").alias("total_amt"),
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("frauds"))


def start_card_running_totals(txns: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Emit the full table of card totals after each batch (complete mode), as a new snapshot; see
    :func:`read_card_running_totals`.

    Partial aggregation inside each batch collapses the hot card before the state shuffle.
    """
    writer = (card_running_totals(txns).writeStream.outputMode("complete")
              .foreachBatch(SnapshotWriter(out_dir)).option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


def read_card_running_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last complete snapshot of the card totals."""
    return read_latest(spark, out_dir).select("cc_num", "txns", "total_amt", "frauds")


def hourly_fraud_windows(txns: DataFrame, watermark: str = "2 hours", window: str = "1 hour") -> DataFrame:
    """Event-time windows of transactions, frauds and amount; rows later than the watermark
    are dropped, and a window is final once the watermark passes its end.

    Windows are cut on the UTC instant of the wall-clock time; ``window_start`` is reported
    back as the wall-clock hour it covers (one-to-one with the window, so no extra groups).
    """
    ts = "trans_date_trans_time"
    timed = txns.withColumn("_event", utc_instant(ts)).withColumn("window_start", wall_clock_hour(ts))
    return (timed.withWatermark("_event", watermark)
                 .groupBy(F.window("_event", window), "window_start")
                 .agg(F.count(F.lit(1)).alias("txns"),
                      F.count(F.when(F.col("is_fraud") == 1, 1)).alias("frauds"),
                      F.sum("amt").alias("amount"))
                 .select("window_start", "txns", "frauds", "amount"))


def start_hourly_fraud_windows(txns: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Append each window once, after the watermark passes its end (exactly-once file sink)."""
    writer = (hourly_fraud_windows(txns).writeStream.outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


DEDUPE_COLUMNS = ("row_id", "trans_num", "cc_num", "trans_date_trans_time", "amt", "is_fraud")


def start_txn_dedupe(txns: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                     redelivery_horizon: str | None = None):
    """Pass each transaction number on once, appending new ones to a Parquet table.

    By default seen numbers stay in the checkpointed state store for as long as the job runs,
    so a redelivery weeks later is still recognised; ``redelivery_horizon`` bounds that state
    (see :func:`drop_redeliveries`).
    """
    unique = drop_redeliveries(txns.select(*DEDUPE_COLUMNS), "trans_num", redelivery_horizon)
    writer = (unique.writeStream.outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()
