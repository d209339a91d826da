"""What a card did before: features of its history, and alerts on sudden changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import haversine_km, strip_ws, wall_clock_seconds
from quarry.operators import join_lookup
from quarry.operators.history import DAY, with_history, with_previous
from quarry.plans.cards import DISTANCE_DUCKDB, distinct_txns
from quarry.plans.velocity import trailing_activity
from quarry.session import checkpointed
from quarry.tables import read_table


def _timed(txns: DataFrame) -> DataFrame:
    """``txns`` with ``_at``, the transaction's wall-clock time in microseconds."""
    return txns.withColumn("_at", F.round(wall_clock_seconds("trans_date_trans_time") * 1_000_000).cast("long"))


def card_history(txns: DataFrame) -> DataFrame:
    """Adds prior_txns, prior_avg_amt, seconds_since_previous and prior_at_merchant to transactions that are
    each there once: the same card's transactions at earlier times, all of them and those at the same
    merchant (whatever the case and surrounding spaces of its name).

    The transactions are stored once, as they are read for each of the two histories and their earlier days."""
    timed = checkpointed(_timed(txns).withColumn("_merchant", F.lower(strip_ws("merchant"))))
    of_card = with_history(timed, ["cc_num"], "_at", {
        "prior_txns": ("sum", F.lit(1)), "_amt_sum": ("sum", F.col("amt")), "_amts": ("sum", F.col("amt").isNotNull().cast("long")),
        "_latest": ("max", F.col("_at"))})
    of_both = with_history(of_card, ["cc_num", "_merchant"], "_at", {"prior_at_merchant": ("sum", F.lit(1))}, of=timed)
    none = F.lit(0).cast("long")
    return of_both.select(
        *txns.columns, F.coalesce("prior_txns", none).alias("prior_txns"),
        F.when(F.col("_amts") > 0, F.col("_amt_sum") / F.col("_amts")).alias("prior_avg_amt"),
        F.floor((F.col("_at") - F.col("_latest")) / 1_000_000).alias("seconds_since_previous"), F.coalesce("prior_at_merchant", none).alias("prior_at_merchant"))


def fraud_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct transaction, what its card had done before it: further inputs for a fraud model."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "cc_num", "trans_date_trans_time", "merchant", "amt", key="row_id")
    return card_history(txns).select("row_id", "prior_txns", "prior_avg_amt", "seconds_since_previous", "prior_at_merchant")


FRAUD_HISTORY_FEATURES_SQL = r"""
SELECT row_id, count(*) OVER card AS prior_txns, avg(amt) OVER card AS prior_avg_amt,
       (epoch_us(trans_date_trans_time) - epoch_us(max(trans_date_trans_time) OVER card)) // 1000000 AS seconds_since_previous,
       count(*) OVER shop AS prior_at_merchant
FROM (SELECT DISTINCT row_id, cc_num, trans_date_trans_time, amt, lower(regexp_replace(merchant, '^\s+|\s+$', '', 'g')) AS m FROM card_txns)
WINDOW card AS (PARTITION BY cc_num ORDER BY trans_date_trans_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       shop AS (PARTITION BY cc_num, m ORDER BY trans_date_trans_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
"""

MIN_TXNS_PER_HOUR = 3
MAX_JUMP_KM = 200.0


def card_velocity_alerts(spark: SparkSession, tables_dir: str, min_txns: int = MIN_TXNS_PER_HOUR, max_jump_km: float = MAX_JUMP_KM) -> DataFrame:
    """Transactions whose card was used at least ``min_txns`` times in the trailing hour, or more than
    ``max_jump_km`` from where it was used just before, however long ago that was."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "cc_num", "trans_date_trans_time", "amt", "merch_lat", "merch_long", key="row_id")
    counted = _timed(trailing_activity(txns, 3600))
    placed = with_previous(counted, "cc_num", ["_at", "row_id"], ["merch_lat", "merch_long"])
    jump = haversine_km(F.col("previous.merch_lat"), F.col("previous.merch_long"), "merch_lat", "merch_long")
    alerts = placed.select("row_id", "cc_num", F.col("txns_in_span").alias("txns_1h"), jump.alias("jump_km")).select(
        "*", (F.col("txns_1h") >= min_txns).alias("velocity_alert"), F.coalesce(F.col("jump_km") > max_jump_km, F.lit(False)).alias("jump_alert"))
    return alerts.where("velocity_alert or jump_alert")


CARD_VELOCITY_ALERTS_SQL = f"""
WITH t AS (SELECT DISTINCT row_id, cc_num, trans_date_trans_time, merch_lat, merch_long FROM card_txns),
     counted AS (SELECT *, count(*) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time
                                          RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS txns_1h,
                        lag(merch_lat) OVER before AS lat, lag(merch_long) OVER before AS long
                 FROM t WINDOW before AS (PARTITION BY cc_num ORDER BY trans_date_trans_time, row_id)),
     placed AS (SELECT row_id, cc_num, txns_1h, {DISTANCE_DUCKDB} AS jump_km FROM counted)
SELECT *, txns_1h >= {MIN_TXNS_PER_HOUR} AS velocity_alert, coalesce(jump_km > {MAX_JUMP_KM}, false) AS jump_alert
FROM placed WHERE txns_1h >= {MIN_TXNS_PER_HOUR} OR jump_km > {MAX_JUMP_KM}
"""

EXPOSURE_DAYS = 30


def fraud_common_purchase_points(spark: SparkSession, tables_dir: str, days: int = EXPOSURE_DAYS) -> DataFrame:
    """Merchants where cards were used within ``days`` before their first fraud, and how many of the cards
    used there these are.

    Uses are brought down to one row for each merchant and card before merchants are counted, so a hot
    merchant is spread over the cards that were used there.
    """
    txns = _timed(read_table(spark, tables_dir, "card_txns").select("cc_num", "merchant", "trans_date_trans_time", "is_fraud"))
    first = checkpointed(txns.where("is_fraud = 1").groupBy("cc_num").agg(F.min("_at").alias("fraud_at")))
    ago = F.col("fraud_at") - F.col("_at")
    exposed = F.coalesce((ago > 0) & (ago <= days * DAY), F.lit(False))
    cards = join_lookup(txns, first, "cc_num", how="left").groupBy(F.lower(strip_ws("merchant")).alias("merchant_key"), "cc_num").agg(
        F.max(exposed).alias("exposed"))
    return (cards.groupBy("merchant_key").agg(F.count_if("exposed").alias("exposed_cards"), F.count("*").alias("cards")).where("exposed_cards > 0")
            .withColumn("exposed_share", F.col("exposed_cards") / F.col("cards")))


FRAUD_COMMON_PURCHASE_POINTS_SQL = rf"""
WITH t AS (SELECT cc_num, trans_date_trans_time AS used_at, is_fraud, lower(regexp_replace(merchant, '^\s+|\s+$', '', 'g')) AS merchant_key FROM card_txns),
     f AS (SELECT cc_num, min(used_at) AS fraud_at FROM t WHERE is_fraud = 1 GROUP BY 1)
SELECT merchant_key, count(DISTINCT cc_num) FILTER (WHERE used_at < fraud_at AND used_at >= fraud_at - INTERVAL {EXPOSURE_DAYS} DAY) AS exposed_cards,
       count(DISTINCT cc_num) AS cards, exposed_cards / cards AS exposed_share
FROM t LEFT JOIN f USING (cc_num) GROUP BY 1 HAVING exposed_cards > 0
"""
