"""Card velocity: for every transaction, how many transactions and how much spend the same card
had in the trailing span (default one hour) - a standard fraud-screening feature.

A window partitioned by card alone would put a hot card (a tenth of all rows) into one task.
Instead time is cut into buckets one span wide; every row is placed in its own bucket and, as
context, in the next one.  The trailing span of a row in bucket b lies inside buckets b-1 and
b, so a window partitioned by (card, bucket) sees every row it needs, and no task holds more
than two spans of one card's activity.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import wall_clock_seconds
from quarry.plans.cards import distinct_txns
from quarry.tables import read_table


def trailing_activity(txns: DataFrame, span_seconds: int = 3600, key: str = "cc_num",
                      ts: str = "trans_date_trans_time", amount: str = "amt") -> DataFrame:
    """Adds ``txns_in_span`` and ``amt_in_span``: rows of the same ``key`` with time in
    [t - span, t] (the row itself and equal times included) and their summed non-NULL amount."""
    timed = txns.withColumn("_e", wall_clock_seconds(ts)).withColumn(
        "_b", F.floor(F.col("_e") / span_seconds).cast("long"))
    copies = F.explode(F.array(
        F.struct(F.col("_b").alias("bucket"), F.lit(True).alias("own")),
        F.struct((F.col("_b") + 1).alias("bucket"), F.lit(False).alias("own")))).alias("_copy")
    placed = (timed.select("*", copies)
                   .select("*", F.col("_copy.bucket").alias("_pb"), F.col("_copy.own").alias("_own")))
    # one window spec for both aggregates: one shuffle on (key, bucket), one sort, one pass
    frame = Window.partitionBy(key, "_pb").orderBy("_e").rangeBetween(-int(span_seconds), 0)
    counted = placed.select("*", F.count(F.lit(1)).over(frame).alias("txns_in_span"),
                            F.sum(amount).over(frame).alias("amt_in_span"))
    return counted.where(F.col("_own")).drop("_e", "_b", "_copy", "_pb", "_own")


def card_txn_velocity(spark: SparkSession, tables_dir: str, span_seconds: int = 3600) -> DataFrame:
    """Per distinct transaction: its card's transaction count and spend in the trailing hour."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"),
                         "row_id", "cc_num", "trans_date_trans_time", "amt")
    return trailing_activity(txns, span_seconds).select(
        "row_id", "cc_num", "trans_date_trans_time", "txns_in_span", "amt_in_span")


def velocity_alerts(velocity: DataFrame, min_txns: int = 4) -> DataFrame:
    """Transactions whose card made at least ``min_txns`` transactions in the trailing span."""
    return velocity.where(F.col("txns_in_span") >= min_txns)


CARD_TXN_VELOCITY_SQL = """
SELECT row_id, cc_num, trans_date_trans_time,
       count(*) OVER w AS txns_in_span, sum(amt) OVER w AS amt_in_span
FROM (SELECT DISTINCT row_id, trans_num, cc_num, trans_date_trans_time, amt FROM card_txns)
WINDOW w AS (PARTITION BY cc_num ORDER BY trans_date_trans_time
             RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
"""
