"""Joins of a large fact table to a lookup, safe under a hot key.

* A lookup that passes a row-count and byte-size check is broadcast: the fact side is never shuffled, so a
  hot key on the fact side costs nothing extra.
* Beyond the bound, hot keys are found from a sample of the fact keys (at most ``max_hot`` of
  them, so the list is bounded).  Fact rows with a hot key join a broadcast of just the lookup
  rows for those keys; all other rows take an ordinary shuffle join, where no key holds more
  than ``hot_share`` of the rows.  Adaptive execution can still split what the sample missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A lookup is shipped whole to every task only when it has at most this many rows and about
# this many bytes of data.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Data size of a row: text and binary by their byte length, other values by a fixed width."""
    sizes = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    total = F.lit(0)
    for s in sizes:
        total = total + s
    return total.cast("long")


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows holding at most ``max_bytes`` of data.

    Reading stops once there are more rows than that, so a large table costs no more than a small one.
    """
    read = df.select(_row_bytes(df).alias("b")).limit(max_rows + 1)
    row = read.agg(F.count(F.lit(1)).alias("n"), F.sum("b").alias("b")).first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def hot_keys(df: DataFrame, key: str, hot_share: float = 0.01, sample: float = 0.01,
             max_hot: int = 1000, seed: int = 17) -> list:
    """Keys holding at least ``hot_share`` of the rows of ``df``, estimated from a sample.

    Only the sampled key column is aggregated, and at most ``max_hot`` keys reach the driver.
    """
    sampled = df.select(key).where(F.col(key).isNotNull()).sample(fraction=sample, seed=seed)
    counts = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return []
    threshold = max(2, hot_share * total)
    rows = counts.where(F.col("n") >= threshold).orderBy(F.desc("n")).limit(max_hot).collect()
    return [r[key] for r in rows]


def join_lookup(fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str | None = None,
                how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS,
                hot_share: float = 0.01, sample: float = 0.01,
                max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Equi-join ``fact`` to ``lookup`` on ``fact_key`` = ``lookup_key`` (``how``: inner or left).

    With one key name the join is ``USING`` that column (one copy in the output); with two the
    output keeps both columns.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_lookup supports inner and left joins")
    same_name = lookup_key is None or lookup_key == fact_key
    lookup_key = lookup_key or fact_key

    def joined(f: DataFrame, lk: DataFrame) -> DataFrame:
        if same_name:
            return f.join(lk, fact_key, how)
        return f.join(lk, f[fact_key] == lk[lookup_key], how)

    if fits_broadcast(lookup, max_rows, max_bytes):
        return joined(fact, F.broadcast(lookup))

    hot = hot_keys(fact, fact_key, hot_share, sample)
    if not hot:
        return joined(fact, lookup)
    hot_lookup = lookup.where(F.col(lookup_key).isin(hot))
    if not fits_broadcast(hot_lookup, max_rows, max_bytes):
        return joined(fact, lookup)
    is_hot = F.col(fact_key).isin(hot)
    hot_part = joined(fact.where(is_hot), F.broadcast(hot_lookup))
    cold_part = joined(fact.where(~is_hot | F.col(fact_key).isNull()),
                       lookup.where(~F.col(lookup_key).isin(hot)))
    return hot_part.unionByName(cold_part)
