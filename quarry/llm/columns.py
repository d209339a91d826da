"""Helpers that the operations of this package share: input columns, Arrow text, stored steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import shared_dir, work_dir
from quarry.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    The built-in ``lower`` is much faster than ``translate`` and does the same to pure ASCII.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def spare(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores added as it takes for ``df`` not to have it."""
    taken = {c.lower() for c in df.columns}
    return [name + "_" * next(n for n in range(len(taken) + 1) if (name + "_" * n).lower() not in taken) for name in names]


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """As ``stored``, but as compressed Parquet, for steps with many rows."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, one after the other, and where each text starts (and the
    last one ends).  NULL counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def slices(starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring texts of about ``size`` bytes together (or one longer text)."""
    first, n = 0, len(starts) - 1
    while first < n:
        last = int(np.searchsorted(starts, starts[first] + size, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit keys (the finaliser of splitmix64); wraps around silently."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
