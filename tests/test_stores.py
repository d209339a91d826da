"""Datasets that are replaced or added to: compaction, the daily store and snapshots of streams."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from quarry.plans import order_history
from quarry.sources import compaction
from quarry.streaming import sources
from quarry.tables import read_table


def small_files(spark, odd_dir, path):
    rows = read_table(spark, odd_dir, "flight_delays").withColumn("delay", F.when(F.col("delay") == "0", "").otherwise(F.col("delay")))
    rows.repartition(110).write.parquet(path)
    return rows


def test_topic_settings_are_passed_on():
    """No topic can be read here, so a stand-in notes what the source is asked for."""
    asked = {}

    class Reader:
        def format(self, name):
            asked["format"] = name
            return self

        def options(self, **options):
            asked.update(options)
            return self

        def load(self):
            return asked

    session = type("Session", (), {"readStream": Reader()})()
    offsets = '{"checks":{"0":23}}'
    assert sources.topic_messages(session, "host:1", "checks", offsets, {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "500"}) == {
        "format": "kafka", "kafka.bootstrap.servers": "host:1", "subscribe": "checks", "startingOffsets": offsets,
        "kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "500"}


def test_old_status_that_arrives_late_splits_a_period(spark, tmp_path):
    """Made up for the test: an order that was paid, put on hold and paid again."""
    def arrived(*rows):
        return spark.createDataFrame(rows, "arrival_id INT, order_id INT, day INT, order_status STRING").selectExpr(
            "*", "timestamp_ntz '2014-01-01 00:00:00' + make_dt_interval(day) AS status_at")

    path = f"{tmp_path}/history"
    order_history.load_arrivals(path, arrived((1, 7, 1, "PAID"), (2, 7, 5, " paid"), (3, 7, 9, "CLOSED")))
    periods = lambda: [(r.order_status, r.valid_from.day - 1, r.valid_to and r.valid_to.day - 1, r.is_current) for r in order_history.read_history(spark, path).orderBy("valid_from").collect()]
    assert periods() == [("PAID", 1, 9, False), ("CLOSED", 9, None, True)]
    order_history.load_arrivals(path, arrived((4, 7, 3, "ON_HOLD")))
    assert periods() == [("PAID", 1, 3, False), ("ON_HOLD", 3, 5, False), ("PAID", 5, 9, False), ("CLOSED", 9, None, True)]
