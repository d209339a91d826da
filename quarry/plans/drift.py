"""Whether the features that arrive for scoring still look like those the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.prefix import running_before
from quarry.plans.cards import FEATURE_COLUMNS
from quarry.plans.messages import parsed_messages
from quarry.plans.model import model_input
from quarry.session import checkpointed
from quarry.tables import read_table


def largest_gap(values: DataFrame) -> DataFrame:
    """Per ``feature``: train_rows, live_rows, train_mean, live_mean and ``shift``, the largest difference between
    the shares of both sides' values that are at most x, over all x (NULL if a side is empty).

    ``values``: feature, value, live (boolean); no NULLs.  Equal values are counted first.  Their counts, each
    weighted with the number of values on the other side, are whole numbers that add up to 0 over a feature,
    so one running sum over all features gives every difference exactly.
    """
    side = lambda live: F.count_if(F.col("live") == live)
    counts = checkpointed(values.groupBy("feature", "value").agg(side(False).alias("train"), side(True).alias("live")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("long"))
    mean = lambda c: F.when(F.sum(c) > 0, F.sum(F.when(F.col(c) > 0, F.col("value") * F.col(c))) / F.sum(c))
    sizes = checkpointed(counts.groupBy("feature").agg(
        total("train").alias("train_rows"), total("live").alias("live_rows"), mean("train").alias("train_mean"), mean("live").alias("live_mean")))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    whole = sizes.where("train_rows > 0 and live_rows > 0").select("feature", "train_rows", "live_rows")
    steps = counts.join(F.broadcast(whole), "feature").select(  # one row for each feature
        F.struct("feature", "value").alias("place"), (exact("train", "live_rows") - exact("live", "train_rows")).cast("decimal(38,0)").alias("step"),
        (F.col("train_rows").cast("double") * F.col("live_rows")).alias("pairs"))
    reached = F.abs(F.coalesce(F.col("before"), F.lit(0)) + F.col("step")).cast("double") / F.col("pairs")
    gaps = running_before(steps, "place", "step", "sum").groupBy(F.col("place.feature").alias("feature")).agg(F.max(reached).alias("shift"))
    return sizes.join(gaps, "feature", "left")


def fraud_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model feature, how far live scoring messages have moved from the training data."""
    once = read_table(spark, tables_dir, "card_txns").where("is_fraud is not null")
    known = model_input(once).select(*FEATURE_COLUMNS)
    messages = read_table(spark, tables_dir, "score_messages").select("msg_id", "value").distinct()
    live = parsed_messages(messages).where("valid").select(*[F.col("features")[n].alias(c) for n, c in enumerate(FEATURE_COLUMNS)])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS])).alias("pair")
    sides = [rows.select(pairs).select("pair.*", F.lit(is_live).alias("live")) for rows, is_live in ((known, False), (live, True))]
    found = largest_gap(sides[0].unionByName(sides[1]))
    every = spark.createDataFrame([(c,) for c in FEATURE_COLUMNS], "feature STRING")
    return every.join(found, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("train_rows", "live_rows")], "train_mean", "live_mean", "shift")
