"""File formats: CSV, JSON, Parquet, Avro and plain text.

Readers take a path and return a DataFrame; writers take a DataFrame and a path.  Text formats
are read under declared schemas wherever the schema is known: inference costs a full extra pass
over the input, which matters at scale.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro ships with Spark as an external module; the short name needs the module registered, the
# class name works whenever its classes are on the class path.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")

# Microsecond timestamp text, so that CSV and JSON copies keep full precision.  Readers use
# Spark's lenient default, which accepts this and shorter forms.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

PARQUET_CODECS = ("gzip", "lz4", "snappy", "zstd", "none")


def _try_avro(action):
    """Run ``action(format_name)`` with the first Avro source name Spark can resolve."""
    last = None
    for name in AVRO_FORMATS:
        try:
            return action(name)
        except AnalysisException as exc:
            if "DATA_SOURCE_NOT_FOUND" not in str(exc) and "Failed to find data source" not in str(exc):
                raise
            last = exc
    raise last


# ---- CSV -------------------------------------------------------------------------------------

# Marks a quoted empty field while reading, so that it can be told apart from NULL.
_EMPTY_MARK = "\u0000"

# Quotes inside text are doubled.
_EXACT_TEXT = {"escape": '"'}
_ROWS_PER_FILE = 1_000_000


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None,
             header: bool = True, comment: str | None = None, keep_empty_strings: bool = False,
             multiline: bool = False, **options) -> DataFrame:
    """CSV with a header line.  With ``schema`` columns bind by position and header names are
    ignored; unreadable values become NULL (PERMISSIVE).  Without it every column is text.

    An unquoted empty field is NULL.  A quoted empty field is NULL too unless
    ``keep_empty_strings``, which keeps it as empty text.  Large files are read by many tasks, except
    with ``multiline``, which is for text that holds line breaks itself: then one task reads each file
    (:func:`write_csv` keeps its files small enough for that).
    """
    reader = spark.read.options(header=header, mode="PERMISSIVE", multiLine=multiline, **_EXACT_TEXT)
    if schema is not None:
        reader = reader.schema(schema)
    if comment:
        reader = reader.option("comment", comment)
    if keep_empty_strings:
        reader = reader.option("emptyValue", _EMPTY_MARK)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    if keep_empty_strings:
        df = df.select(*[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields])
    return df


def read_csv_inferred(spark: SparkSession, path: str, comment: str | None = "#",
                      widen: bool = True, sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with a header, column types inferred; ``comment`` lines are skipped.

    Inference runs once to find the types (over ``sampling_ratio`` of the rows - a full extra
    pass at 1.0); with ``widen`` integer columns become BIGINT and timestamps wall-clock
    TIMESTAMP_NTZ, and the data is then read under that declared schema so that timestamp text
    is never shifted through the session time zone.
    """
    reader = (spark.read.options(header=True, inferSchema=True, **_EXACT_TEXT)
              .option("samplingRatio", sampling_ratio))
    if comment:
        reader = reader.option("comment", comment)
    inferred = reader.csv(path).schema
    if not widen:
        return reader.csv(path)
    fields = []
    for f in inferred.fields:
        dt = f.dataType
        if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)):
            dt = T.LongType()
        elif isinstance(dt, T.TimestampType):
            dt = T.TimestampNTZType()
        fields.append(T.StructField(f.name, dt, True))
    return read_csv(spark, path, T.StructType(fields), comment=comment, keep_empty_strings=True)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists", **options) -> None:
    """CSV with a header line.  The default mode refuses to overwrite an existing folder.

    Leading and trailing spaces in text are kept, NULL is written as an empty field and empty
    text as a quoted empty field, so a read with ``keep_empty_strings`` restores both.
    """
    (df.write.mode(mode)
       .options(header=header, escape='"', maxRecordsPerFile=_ROWS_PER_FILE)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
       .options(**options)
       .csv(path))


# ---- JSON ------------------------------------------------------------------------------------

def read_json(spark: SparkSession, path: str, schema: str | T.StructType | None = None,
              multiline: bool = False, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON Lines (one object per line) or, with ``multiline``, one JSON document - an object or
    an array of objects - per file.  A field absent from an object reads as NULL.

    Without ``schema`` the union of all field names is inferred (over ``sampling_ratio`` of the
    records), sorted by name, whole numbers as BIGINT.  A multiline file cannot be split across
    tasks; many files still parallelise.
    """
    reader = spark.read.option("multiLine", multiline).option("samplingRatio", sampling_ratio)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines; NULL fields are left out of each object."""
    df.write.mode(mode).option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT).json(path)


# ---- Parquet ---------------------------------------------------------------------------------

def write_parquet(df: DataFrame, path: str, codec: str = "snappy", mode: str = "overwrite") -> None:
    """Parquet under ``codec``: gzip, lz4, lz4_raw, snappy, zstd or none."""
    codec = "uncompressed" if codec in ("none", "uncompressed") else codec
    df.write.mode(mode).option("compression", codec).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# ---- Avro ------------------------------------------------------------------------------------

# For copies that should be small: blocks long enough for the codec to find what rows have in common.
COMPACT_AVRO = {"compression": "zstandard", "avro.mapred.sync.interval": "4000000"}


def write_avro(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    _try_avro(lambda fmt: df.write.mode(mode).format(fmt).options(**options).save(path))


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return _try_avro(lambda fmt: spark.read.format(fmt).load(path))


# ---- Text ------------------------------------------------------------------------------------

def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``).  Only ``\\n`` ends a line, so carriage returns,
    tabs and surrounding spaces stay in the value."""
    return spark.read.option("lineSep", "\n").text(path)


def write_pair_lines(df: DataFrame, path: str, key: str, count: str, mode: str = "errorifexists") -> None:
    """Write one ``(key,count)`` line per row as plain text."""
    line = F.format_string("(%s,%d)", F.col(key), F.col(count)).alias("value")
    df.select(line).write.mode(mode).text(path)
