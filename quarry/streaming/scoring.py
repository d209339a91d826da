"""Scoring fraud-check messages with the saved fraud model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.cards import FEATURE_COLUMNS
from quarry.plans.messages import parsed_messages
from quarry.plans.model import score
from quarry.streaming.sources import apply_trigger, drop_redeliveries


def score_messages(model: PipelineModel, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored, rejected) for a batch of messages.

    Valid feature arrays are spread into the model's four input columns and scored by the
    whole saved pipeline, so stream scores equal batch scores exactly.
    """
    parsed = parsed_messages(messages)
    valid = parsed.where(F.col("valid")).select(
        "msg_id", *[F.col("features")[i].alias(name) for i, name in enumerate(FEATURE_COLUMNS)])
    scored = score(model, valid).select("msg_id", F.lit("scored").alias("status"), "probability", "prediction")
    rejected = parsed.where(~F.col("valid")).select("msg_id", F.lit("rejected").alias("status"), "reason", "value")
    return scored, rejected


def start_fraud_scoring(model: PipelineModel, messages: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None, redelivery_horizon: str | None = None):
    """Deduplicate redelivered messages (exactly, or within ``redelivery_horizon`` of arrival),
    score valid ones and write predictions and rejects as JSON, each batch to its own folder
    (replaced if the batch is retried)."""
    unique = drop_redeliveries(messages, "msg_id", redelivery_horizon)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            scored, rejected = score_messages(model, batch)
            scored.write.mode("overwrite").json(f"{out_dir}/predictions/batch_id={batch_id}")
            rejected.write.mode("overwrite").json(f"{out_dir}/rejects/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = unique.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def read_scoring_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Predictions and rejects together: msg_id, status, probability, prediction."""
    preds = spark.read.schema("msg_id BIGINT, status STRING, probability DOUBLE, prediction DOUBLE").json(
        f"{out_dir}/predictions")
    rejects = spark.read.schema("msg_id BIGINT, status STRING").json(f"{out_dir}/rejects")
    return preds.select("msg_id", "status", "probability", "prediction").unionByName(
        rejects.select("msg_id", "status", F.lit(None).cast("double").alias("probability"),
                       F.lit(None).cast("double").alias("prediction")))
