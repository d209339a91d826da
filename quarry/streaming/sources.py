"""Streaming sources: watched folders, sockets and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_stream(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``fmt`` appearing in folder ``path``, read under a fixed schema.

    Without ``schema`` it is inferred once, by a batch read of the files already present; the
    stream keeps that schema for its whole life.
    """
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket with their arrival time (``value``, ``timestamp``).

    A socket cannot be replayed, so a restart loses what arrived while the job was down.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load())


def topic_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Messages of a Kafka topic from ``starting_offsets`` (``latest``, ``earliest`` or JSON with an
    offset for each partition); needs the Kafka connector on the class path.

    ``options`` are any further settings of the source, such as ``maxOffsetsPerTrigger`` for the size
    of a batch or ``kafka.security.protocol``.  Offsets are tracked in the query checkpoint, not
    committed to the broker."""
    settings = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": starting_offsets}
    return spark.readStream.format("kafka").options(**settings | (options or {})).load()


def topic_records(messages: DataFrame) -> DataFrame:
    """Topic messages as the scoring jobs take them: msg_id (from partition and offset, which identify a
    message), msg_partition, msg_key, value and msg_ts."""
    text = message_text(messages)
    return text.select(
        (F.shiftleft(F.col("partition").cast("long"), 44) + F.col("offset")).alias("msg_id"), F.col("partition").alias("msg_partition"),
        F.col("key").alias("msg_key"), "value", F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"))


def message_text(messages: DataFrame) -> DataFrame:
    """Key and value of each message as text, with its topic position and time."""
    return messages.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp")


def apply_trigger(writer, trigger: dict | None):
    """``trigger`` like ``{"processingTime": "10 seconds"}`` or ``{"availableNow": True}``."""
    return writer.trigger(**trigger) if trigger else writer


def drop_redeliveries(stream: DataFrame, key: str, horizon: str | None = None) -> DataFrame:
    """Pass each ``key`` on once.

    Without ``horizon`` every key ever seen stays in the state store (exact; the state grows
    with the number of distinct keys).  With a horizon such as ``"7 days"`` state is bounded:
    the watermark runs on each row's arrival (batch) time, so no row is ever dropped as late,
    and a key is forgotten once the horizon has passed since it was first seen - only a copy
    arriving later than that would pass again.
    """
    if horizon is None:
        return stream.dropDuplicates([key])
    arrived = stream.withColumn("_arrival", F.current_timestamp()).withWatermark("_arrival", horizon)
    return arrived.dropDuplicatesWithinWatermark([key]).drop("_arrival")
