"""Streaming jobs fed from watched folders: final results equal the batch answer, also when the
job is stopped and restarted part-way on the same checkpoint."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from quarry.plans import model
from quarry.streaming import cards as card_streams
from quarry.streaming.sources import file_stream
from quarry.tables import (
    CARD_TXNS_SCHEMA, read_table,
)

NOW = {"availableNow": True}


def feed(table_path: str, folder: str, order_col: str, parts: int, chunks, fmt="parquet"):
    """Write the given chunk numbers of a table, split in ``order_col`` order, into ``folder``."""
    table = pq.read_table(table_path).sort_by(order_col)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    for i in chunks:
        part = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        tmp = f"{folder}.tmp{i}"
        if fmt == "json":
            part.to_pandas(integer_object_nulls=True).to_json(tmp, orient="records", lines=True)
        else:
            pq.write_table(part, tmp)
        os.replace(tmp, os.path.join(folder, f"chunk-{i:03d}.{fmt}"))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def dirs():
    base = tempfile.mkdtemp(prefix="quarry-stream-")
    return f"{base}/in", f"{base}/out", f"{base}/ckpt"


def test_hourly_windows_count_every_on_time_row_across_a_restart(spark, odd_dir):
    src, out, ckpt = dirs()
    path = f"{odd_dir}/card_txns.parquet"
    for chunks in ([0, 1, 2], [3, 4]):  # stopped and resumed on the same checkpoint
        feed(path, src, "row_id", 5, chunks)
        run(card_streams.start_hourly_fraud_windows(
            file_stream(spark, src, CARD_TXNS_SCHEMA, max_files_per_trigger=1), out, ckpt, NOW))
    got = spark.read.parquet(out).toPandas().set_index("window_start")
    assert got.index.is_unique  # every window appended once

    rows = pq.read_table(path).to_pandas().sort_values("row_id", kind="stable")
    ts = rows["trans_date_trans_time"]
    seen_max = ts.cummax().shift(1)
    rows["on_time"] = seen_max.isna() | (ts >= seen_max - pd.Timedelta(hours=2))
    rows["window_start"] = ts.dt.floor("h")
    per = rows.groupby("window_start").agg(total=("row_id", "size"), on_time=("on_time", "sum"),
                                           frauds=("is_fraud", lambda s: int((s == 1).sum())))
    assert len(got) > 0
    final_watermark = ts.max() - pd.Timedelta(hours=2)
    for start, r in per.iterrows():
        if start + pd.Timedelta(hours=1) <= final_watermark:
            assert start in got.index, start
        if start in got.index:
            g = got.loc[start]
            assert r.on_time <= g.txns <= r.total, start
            assert g.frauds <= r.frauds
            if g.txns == r.total:
                assert g.frauds == r.frauds


def test_topic_records_decode_to_text(spark):
    from quarry.streaming.sources import message_text
    # records shaped like a message topic, made up for the test
    records = spark.createDataFrame(
        [(bytearray(b"k1"), bytearray('{"features": [1, 2, 3, 4]}'.encode()), "checks", 0, 5, None),
         (None, bytearray("é".encode()), "checks", 1, 7, None)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    got = [tuple(r) for r in message_text(records).select("key", "value", "partition", "offset").collect()]
    assert got == [("k1", '{"features": [1, 2, 3, 4]}', 0, 5), (None, "é", 1, 7)]


def test_socket_source_is_defined_without_connecting(spark):
    from quarry.streaming.sources import socket_lines
    lines = socket_lines(spark, "localhost", 9)  # nothing connects until a query starts
    assert lines.isStreaming
    assert [f.name for f in lines.schema.fields] == ["value", "timestamp"]


def test_topic_source_needs_the_connector(spark):
    import pytest
    from pyspark.errors import AnalysisException

    from quarry.streaming.sources import topic_messages
    try:
        messages = topic_messages(spark, "localhost:9092", "fraud-checks")
    except AnalysisException as exc:  # connector not on the class path
        assert "kafka" in str(exc).lower()
        return
    assert messages.isStreaming
    pytest.skip("Kafka connector present; reading needs a broker")
