"""Format and codec work on the transaction feed: Avro and Parquet copies, codec conversion
timings, multiset round-trip checks and storage footprints, plus the orders CSV export.

Every job writes below a folder given by the caller, or below a fresh folder in the cluster's
shared checkpoint location.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.compare import fingerprint
from quarry.plans.orders import ORDER_RECORD
from quarry.session import work_dir
from quarry.sources.files import (
    COMPACT_AVRO, PARQUET_CODECS, read_avro, read_csv, read_parquet, write_avro, write_csv, write_parquet,
)
from quarry.sources.footprint import storage_footprint
from quarry.tables import read_table

# The four Parquet codecs of the conversion benchmark.
CONVERSION_CODECS = ("gzip", "lz4", "snappy", "none")


def _timed(action) -> float:
    start = time.perf_counter()
    action()
    return time.perf_counter() - start


def convert_codecs(spark: SparkSession, source: DataFrame, out_dir: str,
                   codecs=CONVERSION_CODECS, verify: bool = False) -> DataFrame:
    """Store ``source`` as Avro, convert that to Parquet under each codec, and each Parquet copy
    back to Avro from its own files.  The five Avro copies are most of what is written, so they are
    compressed well (``COMPACT_AVRO``).  One row per written dataset: rows read back, data files,
    bytes on disk and the seconds its write took (reading its input included).  With ``verify``
    every dataset is also proven to hold exactly the source rows and values (a fingerprint per
    read-back instead of a count; a conversion that changed anything fails the job)."""
    paths, seconds = {}, {}
    paths["avro"] = f"{out_dir}/avro"
    seconds["avro"] = _timed(lambda: write_avro(source, paths["avro"], **COMPACT_AVRO))
    for codec in codecs:
        name = f"parquet_{codec}"
        paths[name] = f"{out_dir}/{name}"
        seconds[name] = _timed(lambda: write_parquet(read_avro(spark, paths["avro"]), paths[name], codec))
    for codec in codecs:
        name = f"avro_from_{codec}"
        paths[name] = f"{out_dir}/{name}"
        seconds[name] = _timed(lambda: write_avro(read_parquet(spark, paths[f"parquet_{codec}"]), paths[name], **COMPACT_AVRO))
    cols = source.columns
    expected = fingerprint(source, cols) if verify else None
    counts = []
    for name, path in paths.items():
        reader = read_avro if name.startswith("avro") else read_parquet
        back = reader(spark, path)
        if verify:
            got = fingerprint(back.select(*cols), cols)
            if got != expected:
                raise ValueError(f"dataset {name} at {path} does not hold the source rows")
            rows = got[0]
        else:
            rows = back.count()
        counts.append((name, rows, float(seconds[name])))
    counted = spark.createDataFrame(counts, "dataset STRING, row_count BIGINT, seconds DOUBLE")
    sizes = storage_footprint(spark, paths)
    return counted.join(sizes, "dataset").select("dataset", "row_count", "file_count", "total_bytes", "seconds")


def codec_conversion_benchmark(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               verify: bool = False) -> DataFrame:
    """The conversion benchmark over categorised transactions (NULL category left out)."""
    source = read_table(spark, tables_dir, "card_txns").where(F.col("category").isNotNull())
    return convert_codecs(spark, source, out_dir or work_dir(spark, "codec-conversion"), verify=verify)


def avro_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The transactions written as Avro files and read back as a new table."""
    path = out_dir or work_dir(spark, "avro-copy")
    write_avro(read_table(spark, tables_dir, "card_txns"), path)
    return read_avro(spark, path)


AVRO_ROUNDTRIP_SQL = "SELECT * FROM card_txns"


def parquet_codec_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            codecs=PARQUET_CODECS) -> DataFrame:
    """Per codec: rows read back from that copy and whether they equal the source as a multiset.

    Equality is checked by fingerprint (row count and two 64-bit hash sums over every column),
    one pass over each copy and no shuffle; the source fingerprint is taken once.
    """
    out_dir = out_dir or work_dir(spark, "parquet-codecs")
    source = read_table(spark, tables_dir, "card_txns")
    cols = source.columns
    expected = fingerprint(source, cols)
    rows = []
    for codec in codecs:
        path = f"{out_dir}/{codec}"
        write_parquet(source, path, codec)
        back = read_parquet(spark, path)
        got = fingerprint(back.select(*cols), cols) if sorted(back.columns) == sorted(cols) else None
        rows.append((codec, got[0] if got else back.count(), got == expected))
    return spark.createDataFrame(rows, "codec STRING, row_count BIGINT, identical BOOLEAN")


def export_csv_roundtrip(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """Write orders as CSV with a header (refusing an existing folder) and read the export back
    under the declared order schema, NULL and empty text kept apart."""
    write_csv(orders, path, header=True, mode="errorifexists")
    return read_csv(spark, path, schema=ORDER_RECORD, keep_empty_strings=True, multiline=True)


def csv_export_with_header(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders exported as CSV with a header (refusing an existing folder) and read back losslessly."""
    path = out_dir or work_dir(spark, "orders-csv")
    return export_csv_roundtrip(spark, read_table(spark, tables_dir, "retail_orders"), path)


CSV_EXPORT_WITH_HEADER_SQL = "SELECT * FROM retail_orders"
