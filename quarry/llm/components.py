"""Connected groups of rows, given pairs of them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import stored


def _joined_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the pairs of one partition: each id with the smallest one it hangs together with."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = above.get(up, up)
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch["child"].tolist(), batch["root"].tolist()):
            a, b = top(a), top(b)
            if a != b:
                above[max(a, b)] = min(a, b)
    ids = list(above)
    yield pd.DataFrame({"child": ids, "root": [top(x) for x in ids]}, dtype="int64")


def components(pairs: DataFrame) -> DataFrame:
    """``pairs`` (child, root: whole numbers, in any order) as groups: child, root, where root is the
    smallest id that child is connected with, over any number of pairs.  Smallest ids have no row.

    Each task first joins up the pairs it has.  Then, until nothing changes: of several roots of a child
    the others are hung below the smallest, and a child whose root has a root itself moves up.
    """
    links = stored(pairs.mapInPandas(_joined_up, "child long, root long"))
    while True:
        low = stored(links.groupBy("child").agg(F.min("root").alias("root")))
        others = links.join(low.withColumnRenamed("root", "low"), "child").where("root > low").select(F.col("root").alias("child"), F.col("low").alias("root"))
        higher = low.select(F.col("child").alias("root"), F.col("root").alias("top"))
        moved = low.join(higher, "root", "left").select("child", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved"))
        links = stored(moved.unionByName(others.distinct().withColumn("moved", F.lit(True))))
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")
