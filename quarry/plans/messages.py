"""Fraud-scoring messages as read from a topic: parsing and validity monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.messages import with_feature_message
from quarry.tables import read_table


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Adds ``features`` (four doubles or NULL), ``valid`` and ``reason`` to each message."""
    return with_feature_message(messages, "value").withColumn("valid", F.col("reason").isNull())


def score_message_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message id with its features or the reason it is unusable."""
    msgs = read_table(spark, tables_dir, "score_messages").select("msg_id", "value").distinct()
    return parsed_messages(msgs).select("msg_id", "features", "valid", "reason")


# DuckDB: the reason for a message, first failing rule first.
MESSAGE_REASON_DUCKDB = """CASE
  WHEN value IS NULL THEN 'null_value'
  WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'bad_json'
  WHEN json_type(value, '$.features') IS DISTINCT FROM 'ARRAY' THEN 'no_features'
  WHEN json_array_length(value, '$.features') <> 4 THEN 'wrong_length'
  WHEN len(list_filter(json_extract(value, ['$.features[0]', '$.features[1]', '$.features[2]', '$.features[3]']),
                       lambda x: json_type(x) NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT'))) > 0 THEN 'null_element'
END"""

SCORE_MESSAGE_PARSE_SQL = f"""
SELECT msg_id, CASE WHEN reason IS NULL THEN CAST(json_extract(value, '$.features') AS DOUBLE[]) END AS features,
       reason IS NULL AS valid, reason
FROM (SELECT DISTINCT msg_id, value, {MESSAGE_REASON_DUCKDB} AS reason FROM score_messages)
"""


def score_message_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages and their partitions per validity outcome ('ok' or the first failed rule)."""
    msgs = (read_table(spark, tables_dir, "score_messages")
            .select("msg_id", "msg_partition", "value").distinct())
    outcome = F.coalesce(F.col("reason"), F.lit("ok"))
    return (with_feature_message(msgs, "value").select(outcome.alias("reason"), "msg_partition").groupBy("reason")
                .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("msg_partition").alias("partitions")))


SCORE_MESSAGE_REJECT_COUNTS_SQL = f"""
SELECT coalesce(reason, 'ok') AS reason, count(*) AS messages, count(DISTINCT msg_partition) AS partitions
FROM (SELECT DISTINCT msg_id, msg_partition, value, {MESSAGE_REASON_DUCKDB} AS reason FROM score_messages)
GROUP BY 1
"""
