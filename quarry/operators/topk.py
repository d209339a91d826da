"""Top-k reports with a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (which must be a total order for a stable report),
    numbered 1..k.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps only its own
    best k rows, so no full sort or shuffle of the input happens.  The rank is numbered over
    the k survivors only.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns)
