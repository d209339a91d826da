"""Reading the project's tables from text exports: CSV, JSON Lines, pretty-printed JSON and
plain text.  Each reader returns the columns and types the rest of the library expects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.files import read_csv, read_csv_inferred, read_json, read_text
from quarry.tables import ZIP_CODES_SCHEMA

# Orders CSV: columns bind by position under these names, whatever the header says.
ORDERS_CSV_RAW = "orderid BIGINT, orderdate STRING, custid BIGINT, orderstatus STRING"

_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?\z"


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """orderid BIGINT, orderdate TIMESTAMP_NTZ, custid BIGINT, orderstatus STRING.

    orderdate is a timestamp only for ``yyyy-MM-dd`` optionally followed by a space and
    ``HH:mm:ss`` with an optional fraction; anything else (other date spellings, invalid dates,
    empty, NULL) is NULL.  Empty status text is NULL; leading spaces stay.
    """
    raw = read_csv(spark, path, schema=ORDERS_CSV_RAW)
    date_text = F.col("orderdate")
    return raw.select(
        "orderid",
        F.when(date_text.rlike(_TIMESTAMP_TEXT), date_text.try_cast("timestamp_ntz")).alias("orderdate"),
        "custid",
        F.when(F.col("orderstatus") != "", F.col("orderstatus")).alias("orderstatus"))


def read_transactions_csv(spark: SparkSession, path: str, comment: str = "#") -> DataFrame:
    """Transactions CSV with a header and ``comment`` lines, types inferred then widened."""
    return read_csv_inferred(spark, path, comment=comment)


def read_all_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, every column read as text exactly as written."""
    return read_csv(spark, path, keep_empty_strings=True)


def _zip_schema() -> T.StructType:
    return T.StructType.fromDDL(ZIP_CODES_SCHEMA)


def read_zip_json(spark: SparkSession, path: str, multiline: bool = False,
                  infer: bool = False) -> DataFrame:
    """Zip-code records from JSON Lines or pretty-printed arrays; absent fields read as NULL.

    By default the record schema is declared (no inference pass); with ``infer`` the union of
    fields is inferred and then conformed to the record's column order and types.
    """
    schema = _zip_schema()
    if not infer:
        # folder partition columns, if any, are not part of the record
        return read_json(spark, path, schema=schema, multiline=multiline).select(*schema.fieldNames())
    inferred = read_json(spark, path, multiline=multiline)
    return inferred.select(*[
        (F.col(f.name) if f.name in inferred.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file below ``path`` (column ``value`` only, whatever folder
    partition columns the layout adds)."""
    return read_text(spark, path).select("value")
