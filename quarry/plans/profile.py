"""A first look at an unfamiliar table: gaps, variety, dominant values and range of every column."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import strip_ws
from quarry.tables import CARD_TXNS_SCHEMA, read_table


def _value_counts(table: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """column_name, its values and how many rows hold each (``n``), for columns of one type."""
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col("`" + f.name.replace("`", "``") + "`").alias("value")) for f in fields])
    return table.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count("*").alias("n"))


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column of any ``table``: rows, nulls, blanks (text only: empty or white space), distinct
    values, rows with the most frequent value, and the range of numbers (without NaN).

    Columns of the same type are counted together, each value with its own type, so every column is read once
    and values are compared as Spark groups them: NaN is one value and 0.0 equals -0.0.  Counting first per
    task and value keeps dominant values from landing in one task.
    """
    by_type = defaultdict(list)
    for field in table.schema.fields:
        by_type[field.dataType.simpleString()].append(field)
    profile = None
    for fields in by_type.values():
        kind = fields[0].dataType
        value, n, filled = F.col("value"), F.col("n"), F.col("value").isNotNull()
        number = value.cast("double") if isinstance(kind, T.NumericType) else F.lit(None).cast("double")
        blanks = F.sum(F.when(strip_ws(value) == "", n).otherwise(0)) if isinstance(kind, T.StringType) else F.lit(None).cast("long")
        part = _value_counts(table, fields).withColumn("number", F.when(~F.isnan(number), number)).groupBy("column_name").agg(
            F.sum("n").alias("rows"), F.sum(F.when(filled, 0).otherwise(n)).alias("nulls"), blanks.alias("blanks"),
            F.count_if(filled).alias("distinct_values"), F.max(F.when(filled, n).otherwise(0)).alias("top_count"),
            F.min("number").alias("min_number"), F.max("number").alias("max_number"))
        profile = part if profile is None else profile.unionByName(part)
    # a table without rows has columns too
    names = table.sparkSession.createDataFrame([(f.name, isinstance(f.dataType, T.StringType)) for f in table.schema.fields], "column_name STRING, is_text BOOLEAN")
    whole = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("rows", "nulls", "distinct_values", "top_count")}
    blank_free = F.when(F.col("is_text"), F.coalesce("blanks", F.lit(0).cast("long")))
    return names.join(profile, "column_name", "left").withColumns(whole | {"blanks": blank_free}).select(
        "column_name", "rows", "nulls", "blanks", "distinct_values", "top_count", "min_number", "max_number")


def table_column_profile(spark: SparkSession, tables_dir: str, table: str = "card_txns") -> DataFrame:
    """The profile of one table, by default the transaction feed."""
    return column_profile(read_table(spark, tables_dir, table))


_NUMBERS = ("BIGINT", "INT", "DOUBLE")
TABLE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(rf"""
SELECT '{name}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS nulls,
       {r"CAST(coalesce(sum(n) FILTER (WHERE regexp_full_match(v, '\s*')), 0) AS BIGINT)" if kind == "STRING" else "NULL"} AS blanks,
       count(v) AS distinct_values, coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS top_count,
       {"CAST(min(v) FILTER (WHERE NOT isnan(CAST(v AS DOUBLE))) AS DOUBLE)" if kind in _NUMBERS else "NULL"} AS min_number,
       {"CAST(max(v) FILTER (WHERE NOT isnan(CAST(v AS DOUBLE))) AS DOUBLE)" if kind in _NUMBERS else "NULL"} AS max_number
FROM (SELECT "{name}" AS v, count(*) AS n FROM card_txns GROUP BY 1)""" for name, kind in (c.split() for c in CARD_TXNS_SCHEMA.split(", ")))
