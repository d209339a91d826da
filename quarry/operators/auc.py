"""Area under the ROC curve, exact and distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.prefix import running_before


def roc_auc(df: DataFrame, score: str, label: str, buckets: int | None = None) -> DataFrame:
    """One row: positives, negatives, auc.

    auc is the share of (positive, negative) pairs in which the positive scores higher, ties
    counting one half (the trapezoid area under the ROC curve).  Labels other than 0 and 1 and
    NULL scores are left out; auc is NULL when either class is empty.

    Plan: count positives and negatives per distinct score (partial aggregation, so a score held
    by a third of all rows is one row after the first step), then the negatives below each
    score with :func:`running_before` - no step gathers the data into one task.
    """
    rows = (df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
              .select(F.col(score).cast("double").alias("s"), F.col(label).cast("int").alias("y")))
    per_score = rows.groupBy("s").agg(
        F.count(F.when(F.col("y") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("y") == 0, 1)).alias("neg"))
    ranked = running_before(per_score, "s", "neg", "sum", out="neg_below", buckets=buckets)
    wins = F.col("pos") * (F.coalesce("neg_below", F.lit(0)) + F.col("neg") / 2.0)
    agg = ranked.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.sum(wins).alias("w"))
    return agg.select(
        F.coalesce(F.col("p"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.col("p") > 0) & (F.col("n") > 0),
               F.col("w") / (F.col("p").cast("double") * F.col("n"))).alias("auc"))
