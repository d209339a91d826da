"""Arrival lateness of the transaction feed.

Rows are delivered in ``row_id`` order but their event times are not monotone: a few arrive
hours or weeks after later events.  For every transaction, lateness is how far its event time
lies behind the largest event time delivered before it; the profile counts transactions per
lateness band, which is what a stream's watermark delay must be chosen against (the hourly
fraud windows drop rows more than two hours late).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import wall_clock_seconds
from quarry.operators.prefix import running_before
from quarry.plans.cards import distinct_txns
from quarry.tables import read_table

# Lateness bands in seconds: (label, upper bound exclusive); on-time rows have lateness 0.
LATENESS_BANDS = (("up_to_1h", 3600), ("1h_to_2h", 7200), ("2h_to_24h", 86400),
                  ("1d_to_7d", 7 * 86400))


def with_lateness(txns: DataFrame, order_col: str = "row_id", ts: str = "trans_date_trans_time") -> DataFrame:
    """Adds ``lateness_seconds``: the largest event time among rows earlier in ``order_col``
    minus this row's event time, or 0 when no earlier row is later in time."""
    timed = txns.withColumn("_e", wall_clock_seconds(ts))
    prior = running_before(timed, order_col, "_e", "max", out="_prior")
    late = F.greatest(F.col("_prior") - F.col("_e"), F.lit(0.0))
    return prior.withColumn("lateness_seconds", F.coalesce(late, F.lit(0.0))).drop("_e", "_prior")


def lateness_band(seconds) -> F.Column:
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    band = F.when(c == 0, "on_time")
    for label, bound in LATENESS_BANDS:
        band = band.when(c < bound, label)
    return band.otherwise("over_7d")


def card_txn_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct transactions per lateness band: count, frauds and the largest lateness."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "row_id", "trans_date_trans_time", "is_fraud")
    late = with_lateness(txns)
    return late.groupBy(lateness_band("lateness_seconds").alias("band")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("frauds"),
        F.max("lateness_seconds").alias("max_lateness_seconds"))


CARD_TXN_LATENESS_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT row_id, trans_num, trans_date_trans_time, is_fraud FROM card_txns),
e AS (SELECT *, epoch(trans_date_trans_time) AS s FROM t),
p AS (SELECT *, greatest(coalesce(max(s) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - s, 0), 0) AS late
      FROM e)
SELECT CASE WHEN late = 0 THEN 'on_time' WHEN late < 3600 THEN 'up_to_1h' WHEN late < 7200 THEN '1h_to_2h'
            WHEN late < 86400 THEN '2h_to_24h' WHEN late < 604800 THEN '1d_to_7d' ELSE 'over_7d' END AS band,
       count(*) AS txns, count(*) FILTER (WHERE is_fraud = 1) AS frauds, CAST(max(late) AS DOUBLE) AS max_lateness_seconds
FROM p GROUP BY 1
"""
