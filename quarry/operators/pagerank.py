"""How much of a network's traffic runs through each of its nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import fits_broadcast
from quarry.session import checkpointed


def page_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """``nodes`` (node) with their PageRank ``score``, where traffic follows ``links`` (source, target, weight;
    each pair once) in proportion to their weight.  What reaches a node without links goes to all nodes alike.

    Steps are repeated until no score can be further from the exact one than ``tolerance`` times that: a step
    brings all scores together closer by the damping at least, so the change in the last one bounds what is
    left.  Each step reads the links once; scores are sent to them whole only if their size has been checked.
    """
    count = nodes.count()
    if not count:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    out = links.groupBy("source").agg(F.sum("weight").alias("total"))
    small = F.broadcast if fits_broadcast(nodes) else lambda df: df
    shares = checkpointed(links.join(small(out), "source").select("source", "target", (F.col("weight") / F.col("total")).alias("share")))
    scores = checkpointed(nodes.join(small(out.withColumnRenamed("source", "node")), "node", "left").select(
        "node", F.col("total").isNull().alias("ends"), F.lit(1 / count).alias("score")))
    ended = F.sum(F.when(F.col("ends"), F.col("score")).otherwise(0.0)).alias("ended")
    state = scores.agg(ended).first()
    while True:
        inflow = shares.join(small(scores.withColumnRenamed("node", "source")), "source").groupBy(F.col("target").alias("node")).agg(
            F.sum(F.col("score") * F.col("share")).alias("inflow"))
        score = (1 - damping + damping * state.ended) / count + damping * F.coalesce("inflow", F.lit(0.0))
        scores = checkpointed(scores.join(small(inflow), "node", "left").select("node", "ends", score.alias("score"), F.abs(score - F.col("score")).alias("moved")))
        state = scores.agg(ended, F.sum("moved").alias("moved"), F.min("score").alias("least")).first()
        # sums of doubles are exact to about 1e-15, which is where scores stop moving
        if state.moved * damping / (1 - damping) <= max(tolerance * state.least, 1e-15):
            return scores.select("node", "score")
