"""Scoring requests: transactions turned into the messages that the scoring topic expects."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.messages import with_feature_message
from quarry.plans.cards import FEATURE_COLUMNS, fraud_features
from quarry.streaming.sources import apply_trigger, drop_redeliveries


def scoring_requests(txns: DataFrame) -> DataFrame:
    """row_id, msg_key (the transaction number), value and unusable for each transaction.

    ``value`` is a JSON object with the four model features and nothing else.  It is NULL if one of them is
    missing or not finite; ``unusable`` then names the first such feature.
    """
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))  # NaN is larger than any number
    rows = fraud_features(txns, keys=("row_id", "trans_num"))
    unusable = F.coalesce(*[F.when(~finite(F.col(c)), F.lit(c)) for c in FEATURE_COLUMNS])
    value = F.to_json(F.struct(F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features")))
    return rows.select("row_id", F.col("trans_num").alias("msg_key"), F.when(unusable.isNull(), value).alias("value"), unusable.alias("unusable"))


def start_request_publishing(txns: DataFrame, fmt: str, options: Mapping[str, str], checkpoint: str, trigger: dict | None = None,
                             redelivery_horizon: str | None = None):
    """Send one request for each transaction of the stream that can be scored.

    ``fmt`` and ``options`` are those of the sink: ``parquet`` with a ``path``, or ``kafka`` with
    ``kafka.bootstrap.servers``, ``topic`` and any further setting.  Files hold each request once.  A topic may
    get the last batch again after a restart; its messages are told apart by their key.
    """
    usable = scoring_requests(txns).where("unusable IS NULL").drop("unusable")
    once = drop_redeliveries(usable, "row_id", redelivery_horizon)
    if fmt == "kafka":
        once = once.select(F.col("msg_key").alias("key"), "value")
    return apply_trigger(once.writeStream.format(fmt).options(**options).option("checkpointLocation", checkpoint), trigger).start()


def start_unusable_list(txns: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, redelivery_horizon: str | None = None):
    """Append each transaction that cannot be scored once to a Parquet table, with the feature it lacks."""
    unusable = scoring_requests(txns).where("unusable IS NOT NULL").drop("value")
    once = drop_redeliveries(unusable, "row_id", redelivery_horizon)
    return apply_trigger(once.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint), trigger).start()


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests written as files, with the ``features`` a reader of the message finds in them."""
    sent = spark.read.schema("row_id BIGINT, msg_key STRING, value STRING").parquet(folder)
    return with_feature_message(sent).select("row_id", "msg_key", "value", "features")
