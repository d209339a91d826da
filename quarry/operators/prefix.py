"""Running aggregates in a global order, without gathering the data into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def running_before(df: DataFrame, order_col: str, value_col: str, fn: str = "sum",
                   out: str = "before", buckets: int | None = None) -> DataFrame:
    """Adds ``out`` = ``fn`` (sum, max or min) of ``value_col`` over all rows whose
    ``order_col`` is strictly smaller (NULL when there are none).  ``order_col`` must be
    unique (aggregate per order value first when it is not); NaN is the largest value.

    A window ordered over the whole table would run in a single task.  Instead the rows are
    range-partitioned by ``order_col`` (``buckets`` ranges, or as many as the session's shuffle
    partitions) and checkpointed with the number of their range; a window partitioned by range
    handles rows inside a range, and a broadcast table with one row per range supplies everything
    in lower ranges.
    """
    agg = _AGGS[fn]
    ranged = df.repartitionByRange(buckets, order_col) if buckets else df.repartitionByRange(order_col)
    bucketed = checkpointed(ranged.withColumn("_b", F.spark_partition_id()))

    inside = Window.partitionBy("_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_range = (bucketed.groupBy("_b").agg(agg(value_col).alias("_r"))
                         .withColumn("_lower", agg("_r").over(lower)).select("_b", "_lower"))
    within = bucketed.withColumn("_inside", agg(value_col).over(inside))
    joined = within.join(F.broadcast(per_range), "_b", "left")
    if fn == "sum":
        combined = F.when(F.col("_inside").isNull() & F.col("_lower").isNull(), None).otherwise(
            F.coalesce("_inside", F.lit(0)) + F.coalesce("_lower", F.lit(0)))
    elif fn == "max":
        combined = F.greatest("_inside", "_lower")
    else:
        combined = F.least("_inside", "_lower")
    return joined.withColumn(out, combined).drop("_b", "_inside", "_lower")
