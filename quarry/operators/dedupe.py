"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import fits_broadcast
from quarry.session import checkpointed


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: str | None = None) -> DataFrame:
    """One whole row per key (NULL keys form their own group).

    Without ``order_by`` any row of the key survives (``dropDuplicates``).  With ``order_by``
    (an atomic column) the survivor is a row with the key's smallest ``order_by`` value, picked
    without sorting the input: a hash aggregate finds the smallest value per key, a join - with
    the per-key table broadcast when it passes the size check - keeps only the rows carrying it,
    and only those few candidates are deduplicated.
    """
    keys = list(keys)
    if not order_by:
        return df.dropDuplicates(keys)
    aliases = [f"_key{i}" for i in range(len(keys))]
    firsts = df.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)]).agg(
        F.min(order_by).alias("_first"))
    # stored once (one row per key), so the size check and the join do not aggregate twice
    firsts = checkpointed(firsts)
    if fits_broadcast(firsts):
        firsts = F.broadcast(firsts)
    cond = F.col(order_by).eqNullSafe(F.col("_first"))  # a key without any value keeps a row too
    for k, a in zip(keys, aliases):
        cond = cond & F.col(k).eqNullSafe(F.col(a))
    candidates = df.join(firsts, cond).select(*df.columns)
    return candidates.dropDuplicates(keys)
