"""What came before a row, per key, with the history of one key spread over many tasks.

Time is cut into spans.  Inside a span a window sees the rows of one key and span; everything earlier comes
from a table with one row for each key and span.  So a key that holds a third of all rows is worked on by as
many tasks as it has spans, and results are exact however long ago something happened.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds

_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}


def with_history(df: DataFrame, key: Sequence[str], at: str, values: Mapping[str, tuple[str, Column]], span: int = DAY,
                 of: DataFrame | None = None) -> DataFrame:
    """``df`` with a column for each of ``values`` (name: (``sum``, ``max`` or ``min``, expression)), taken over
    the rows of the same ``key`` whose ``at`` (a whole number) is smaller; NULL where there are none.

    Rows at the same instant are not part of each other's history.  A row with a NULL in its key has none.
    If ``df`` is costly to compute, give the rows that it was made from as ``of``: each of its rows, with the
    columns that are needed here.  Earlier spans are then summed up from these.
    """
    key, names = list(key), list(values)
    spanned = lambda rows: rows.withColumn("_span", F.floor(F.col(at) / span)).select("*", *[e.alias(f"_{n}") for n, (_, e) in values.items()])
    placed = spanned(df)
    fn = {n: _AGGREGATES[f] for n, (f, _) in values.items()}
    within = Window.partitionBy(*key, "_span").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (placed if of is None else spanned(of)).groupBy(*key, "_span").agg(*[fn[n](f"_{n}").alias(f"_{n}") for n in names]).select(
        *key, "_span", *[fn[n](f"_{n}").over(earlier).alias(f"_{n}_before") for n in names])
    joined = placed.select("*", *[fn[n](f"_{n}").over(within).alias(n) for n in names]).join(spans, [*key, "_span"], "left")

    def both(name: str) -> Column:
        near, far = F.col(name), F.col(f"_{name}_before")
        joined_up = F.coalesce(near + far, near, far) if values[name][0] == "sum" else (F.greatest if values[name][0] == "max" else F.least)(near, far)
        keyed = F.lit(True)
        for k in key:
            keyed = keyed & F.col(k).isNotNull()
        return F.when(keyed, joined_up).alias(name)

    return joined.select(*df.columns, *[both(n) for n in names])


def with_previous(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], out: str = "previous", span: int = DAY) -> DataFrame:
    """``df`` with ``out``, a struct of ``columns`` of the row before it among those of the same ``key``, in
    the order of ``order`` (the first one a whole number; together unique); NULL for a key's first row."""
    placed = df.withColumn("_span", F.floor(F.col(order[0]) / span)).withColumn("_own", F.struct(*columns))
    within = Window.partitionBy(key, "_span").orderBy(*order)
    spans = placed.groupBy(key, "_span").agg(F.max_by("_own", F.struct(*order)).alias("_last")).select(
        key, "_span", F.lag("_last").over(Window.partitionBy(key).orderBy("_span")).alias("_last"))
    joined = placed.withColumn("_near", F.lag("_own").over(within)).join(spans, [key, "_span"], "left")
    return joined.select(*df.columns, F.coalesce("_near", "_last").alias(out))
