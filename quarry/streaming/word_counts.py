"""Word counts over a stream of text lines.

Two behaviours: running totals since the job started (state kept in the checkpoint), and counts
within each two-second batch of arrival time with nothing carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import tokens_jvm, tokens_sql
from quarry.sources.versions import SnapshotWriter, read_latest
from quarry.streaming.sources import apply_trigger


def running_word_counts(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Case-sensitive totals per token, SQL split (every empty piece kept)."""
    words = lines.select(F.explode(tokens_sql(line_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_running_word_counts(lines: DataFrame, out_dir: str, checkpoint: str,
                              trigger: dict | None = None, line_col: str = "value"):
    """Emit the complete table of totals after each batch, as a new snapshot that can be read while
    the stream goes on (see :func:`read_running_word_counts`).

    The totals live in the checkpointed state store, so they survive a restart; the snapshot
    written for batch N is fully rewritten if batch N is retried.
    """
    counts = running_word_counts(lines, line_col)
    writer = (counts.writeStream.outputMode("complete").foreachBatch(SnapshotWriter(out_dir))
              .option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


def read_running_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last complete snapshot."""
    return read_latest(spark, out_dir).select("word", "count")


def batch_start(ts, seconds: int = 2):
    """Start of the ``seconds``-long interval holding ``ts``, aligned to the epoch."""
    return F.window(ts, f"{seconds} seconds").getField("start")


def start_batch_word_counts(lines: DataFrame, out_dir: str, checkpoint: str,
                            trigger: dict | None = None, line_col: str = "value",
                            time_col: str = "timestamp", seconds: int = 2):
    """Count case-sensitive JVM-split tokens per (interval of arrival time, token).

    Stateless: every micro-batch counts only its own lines and writes them to its own folder
    ``batch_id=N`` (replaced if the batch is retried).  A reader adds up the folders, which
    merges an interval that happened to straddle two micro-batches.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.select(batch_start(F.col(time_col), seconds).alias("batch_start"),
                               F.explode(tokens_jvm(line_col)).alias("word"))
                       .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count")))
        counts.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def read_batch_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = spark.read.parquet(out_dir)
    return (parts.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count")))
