"""Format round trips, codecs, CSV export and the storage footprint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from quarry.plans import storage
from quarry.sources.files import read_csv, write_avro, write_csv
from quarry.sources.footprint import storage_footprint
from quarry.tables import read_table


def fresh() -> str:
    return tempfile.mkdtemp(prefix="quarry-test-")


def test_parquet_codecs_roundtrip(spark, odd_dir):
    result = {r.codec: r for r in storage.parquet_codec_roundtrip(spark, odd_dir, fresh()).collect()}
    n = read_table(spark, odd_dir, "card_txns").count()
    assert set(result) == {"gzip", "lz4", "snappy", "zstd", "none"}
    assert all(r.row_count == n and r.identical for r in result.values())


def test_avro_copies_of_a_conversion_are_small(spark):
    """Made up for the test: cardholders whose details come again with each of their transactions."""
    source = spark.range(60_000).selectExpr("id", "sha2(string(id % 500), 256) AS holder", "sha2(string(id % 300), 256) AS street")
    plain, out = f"{fresh()}/plain", fresh()
    write_avro(source, plain)
    sizes = {r.dataset: r.total_bytes for r in storage.convert_codecs(spark, source, out, ("gzip",), verify=True).collect()}
    whole = storage_footprint(spark, {"plain": plain}).first().total_bytes
    assert max(sizes["avro"], sizes["avro_from_gzip"]) < whole / 2


def test_footprint_of_missing_and_empty_folders(spark):
    base = fresh()
    os.makedirs(f"{base}/empty")
    got = {r.dataset: (r.file_count, r.total_bytes) for r in
           storage_footprint(spark, {"missing": f"{base}/none", "empty": f"{base}/empty"}).collect()}
    assert got == {"missing": (0, 0), "empty": (0, 0)}


def test_csv_export_keeps_null_empty_and_spaces(spark):
    rows = [(1, "2014-01-01", 5, " COMPLETE"), (2, "", None, "closed "), (3, None, 7, ""), (3, None, 7, "")]
    orders = spark.createDataFrame(rows, "order_id BIGINT, order_date STRING, order_customer_id BIGINT, order_status STRING")
    path = f"{fresh()}/orders"
    back = storage.export_csv_roundtrip(spark, orders, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r)
    with pytest.raises(AnalysisException):
        write_csv(orders, path)


def test_csv_reader_binds_by_position(spark):
    path = f"{fresh()}/c"
    df = spark.createDataFrame([(1, "x"), (2, None)], "a INT, b STRING").toDF("Name With Space", "other")
    write_csv(df, path)
    back = read_csv(spark, path, schema="id BIGINT, label STRING")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "x"), (2, None)]


def test_validation_writes_clean_and_quarantine_tables(spark, odd_dir):
    from quarry.plans.cards import validation_reason, write_validated
    txns = read_table(spark, odd_dir, "card_txns")
    clean, quarantine = write_validated(txns, f"{fresh()}/checked")
    clean_rows = spark.read.parquet(clean)
    bad_rows = spark.read.parquet(quarantine)
    assert clean_rows.count() + bad_rows.count() == txns.count()
    assert clean_rows.where("reason IS NOT NULL").count() == 0
    assert bad_rows.where("reason IS NULL").count() == 0
    expected_bad = validation_reason(txns).where("NOT valid").count()
    assert bad_rows.count() == expected_bad > 0


def test_readers_accept_timestamps_with_or_without_fractions(spark):
    from quarry.sources.files import read_json
    base = fresh()
    with open(f"{base}/a.csv", "w") as fh:
        fh.write("id,ts\n1,2019-01-01 00:00:18\n2,2019-01-01 00:00:18.123456\n3,2019-01-01T05:06:07\n")
    got = [r.ts.isoformat() for r in read_csv(spark, f"{base}/a.csv", schema="id INT, ts TIMESTAMP_NTZ").orderBy("id").collect()]
    assert got == ["2019-01-01T00:00:18", "2019-01-01T00:00:18.123456", "2019-01-01T05:06:07"]
    with open(f"{base}/a.json", "w") as fh:
        fh.write('{"id": 1, "ts": "2019-01-01 00:00:18"}\n{"id": 2, "ts": "2019-01-01 00:00:18.5"}\n')
    got = [r.ts.isoformat() for r in read_json(spark, f"{base}/a.json", schema="id INT, ts TIMESTAMP_NTZ").orderBy("id").collect()]
    assert got == ["2019-01-01T00:00:18", "2019-01-01T00:00:18.500000"]


def test_csv_keeps_any_text(spark, tmp_path):
    from quarry.sources.files import read_csv, write_csv

    texts = ["a\nb", "a\r\nb", "\r", 'say "x"', "back\\", 'both\\"', "", None, " space ", "#note", "a,b"]  # made up for this test
    df = spark.createDataFrame([(str(n), t) for n, t in enumerate(texts)], "n STRING, t STRING")
    write_csv(df, f"{tmp_path}/csv")
    back = read_csv(spark, f"{tmp_path}/csv", keep_empty_strings=True, multiline=True)
    assert {int(r.n): r.t for r in back.collect()} == dict(enumerate(texts))


def test_large_csv_file_is_read_by_many_tasks(spark, tmp_path):
    write_csv(spark.range(200_000).coalesce(1), f"{tmp_path}/csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        back = read_csv(spark, f"{tmp_path}/csv", schema="id LONG")
        assert back.rdd.getNumPartitions() > 4 and back.agg({"id": "sum"}).first()[0] == sum(range(200_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
