"""Exact duplicates of a new batch of texts, within it and against an immutable snapshot.

The snapshot's digests are summed up once in static filters, one for each of many buckets.  A digest
of the batch that its bucket's filter does not know is new, and nothing of the snapshot is read for
it; the others meet the snapshot's digests, and the bytes of both texts are compared.  Repeats inside
the batch are grouped on their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import ascii_lower, documents, spare, stored
from quarry.llm.fuse import FuseFilter, build

DIGESTS_PER_BUCKET = 1 << 16
LEAST_BUCKETS = 256
FILTER = "bucket long, seed string, segment int, cells binary"


def digest(text: Column) -> Column:
    """SHA-256 (hex) of a text with A-Z in lower case; NULL counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def _heads(digests: pd.Series) -> np.ndarray:
    return np.array([int(d[:16], 16) for d in digests], dtype=np.uint64)


def snapshot_filters(groups: DataFrame) -> DataFrame:
    """One static filter for each ``bucket`` of distinct digests."""

    def summed_up(rows: pd.DataFrame) -> pd.DataFrame:
        made = build(_heads(rows["digest"]))
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "seed": str(made.seed),
                             "segment": made.segment, "cells": [made.cells]})

    return groups.select("bucket", "digest").groupBy("bucket").applyInPandas(summed_up, FILTER)


def screened(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """The batch's ``groups`` with ``perhaps``: whether the filter of their bucket may know them."""

    def tested(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        perhaps = np.zeros(len(rows), dtype=bool)
        for f in known.itertuples():
            perhaps |= FuseFilter(int(f.seed), f.segment, f.cells).might_hold(_heads(rows["digest"]))
        return rows.assign(perhaps=perhaps)

    schema = groups.withColumn("perhaps", F.lit(True)).schema
    return groups.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(tested, schema)


def _same_bytes(df: DataFrame, key: str, text: str, pairs: DataFrame) -> DataFrame:
    """Digests of ``pairs`` (digest, old_key, new_key) whose two texts are equal byte for byte."""
    ends = pairs.select("digest", F.explode(F.array("old_key", "new_key")).alias("key"))
    texts = df.select(df[key].alias("key"), ascii_lower(F.coalesce(df[text], F.lit(""))).alias("text"))
    found = texts.join(ends, "key").where(digest(F.col("text")) == F.col("digest"))
    return found.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a = b").select("digest")


def duplicate_groups(df: DataFrame, new: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``df``: ``key``, ``keep_id`` (the largest key among equal texts), ``group_size``,
    ``kept`` and ``text_sha256``.  Rows where ``new`` is true are the batch, the others the snapshot.

    Texts are equal when they are identical with A-Z in lower case; NULL counts as empty.  Rows that
    repeat both key and text are all counted, and all kept or none.  A NULL key is never the one to
    keep while another key has the same text.
    """
    keyed = stored(df.select(df[key].alias("key"), digest(df[text]).alias("digest"), F.coalesce(new, F.lit(True)).alias("new")))
    buckets = max(LEAST_BUCKETS, keyed.count() // DIGESTS_PER_BUCKET)
    groups = stored(keyed.groupBy("digest", "new").agg(F.max("key").alias("keep"), F.count("*").alias("size"))
                    .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets))))
    old, batch = groups.where("not new").drop("new"), groups.where("new").drop("new")
    batch = stored(screened(batch, snapshot_filters(old)))

    positive = batch.where("perhaps").select("digest", F.col("keep").alias("new_key"), F.col("size").alias("new_size"))
    met = stored(old.join(positive, "digest").select("digest", F.col("keep").alias("old_key"), "size", "new_key", "new_size"))
    equal = stored(met.join(_same_bytes(df, key, text, met), "digest"))
    merged = equal.select("digest", F.greatest("old_key", "new_key").alias("keep"), (F.col("size") + F.col("new_size")).alias("size"))
    alone = old.select("digest", "keep", "size").unionByName(batch.select("digest", "keep", "size"))
    final = stored(alone.join(merged.select("digest"), "digest", "left_anti").unionByName(merged))

    return keyed.join(final, "digest").select(
        F.col("key").alias(key), F.col("keep").alias("keep_id"), F.col("size").alias("group_size"),
        F.col("key").eqNullSafe(F.col("keep")).alias("kept"), F.col("digest").alias("text_sha256"))


def later_half(df: DataFrame, key: str = "doc_id") -> Column:
    """True for rows in the upper half of the range of keys: the batch, where a table has no dates.
    Any other cut gives the same groups."""
    ends = df.agg(F.min(key).alias("a"), F.max(key).alias("b")).first()
    return df[key] > ((ends["a"] or 0) + (ends["b"] or 0)) // 2


def drop_exact_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row for each different text, the one with the largest key."""
    groups = stored(duplicate_groups(df, later_half(df, key), key, text))
    own_key, own_digest, mark = spare(df, "_key", "_digest", "_mark")
    own = groups.select(F.col(key).alias(own_key), F.col("text_sha256").alias(own_digest), "kept")
    marked = df.withColumn(mark, digest(df[text]))
    same = lambda rows, other: rows[key].eqNullSafe(other[own_key]) & (rows[mark] == other[own_digest])
    gone = own.where("not kept").drop("kept")
    left = marked.join(gone, same(marked, gone), "left_anti")
    again = own.where("kept").groupBy(own_key, own_digest).count().where("count > 1").drop("count")
    if not again.isEmpty():  # rows that repeat key and text: any one of them stays
        again = stored(again)
        left = left.join(again, same(left, again), "left_anti").unionByName(
            left.join(again, same(left, again), "left_semi").dropDuplicates([key, mark]))
    return left.drop(mark)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    docs = documents(spark, tables_dir)
    return duplicate_groups(docs, later_half(docs))
