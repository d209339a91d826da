"""Near duplicates: texts whose sets of word shingles are similar, grouped over any number of steps.

Texts with equal sets are one class from the start.  SuperMinHash signatures are cut into bands; classes
that agree in a band are compared with the best connected class of that band, which is most often the one
that the others were copied from, so a band that thousands share costs thousands of comparisons and not
their square.  Pairs are confirmed on the full sets.  Where a band still holds several groups after that,
the classes outside the group of its centre are compared with all others there.  Only pairs that cannot be
similar are left out: each set has a row of bits, every item flips one of them, and so two sets differ in at
least as many items as bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import documents, mix64, spare, stored, text_bytes
from quarry.llm.components import components
from quarry.llm.shingles import band_hashes, shingle_sets, signature

# A pair of similarity 0.8 agrees in a band with probability 0.8^5 and in none of 40 with 1e-7.
BANDS = 40
ROWS = 5
PERCENT = 80
WORDS = 5
BITS = 512


def _signed(df: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per row: key, print (hash of the text), n (size of its set), two hashes of the set, bands."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, bands = [], [], [], []
            for items in shingle_sets(*text_bytes(batch.column("text")), words):
                sizes.append(len(items))
                one.append(items.sum())
                two.append(mix64(items).sum())
                bands.append(band_hashes(signature(items, BANDS * ROWS), ROWS) if len(items) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("print"), pa.array(sizes, pa.int64()), *[pa.array(np.array(h, dtype=np.uint64).view(np.int64)) for h in (one, two)],
                 pa.array(bands, pa.list_(pa.int64()))], names=["key", "print", "n", "one", "two", "bands"])

    return df.select(df[key].alias("key"), F.xxhash64(df[text]).alias("print"), df[text].alias("text")).mapInArrow(
        signed, "key long, print long, n long, one long, two long, bands array<long>")


def _flipped(items: np.ndarray) -> np.ndarray:
    """``BITS`` bits, as whole numbers: whether an odd number of items falls on each."""
    odd = np.bincount((items % np.uint64(BITS)).astype(np.int64), minlength=BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(df: DataFrame, key: str, text: str, words: int, wanted: DataFrame) -> DataFrame:
    """The full sets of the rows that ``wanted`` (key, print) names: node, items, bits (see ``_flipped``)."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(*text_bytes(batch.column("text")), words))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in ([s.view(np.int64) for s in sets], [_flipped(s) for s in sets])]
            yield pa.RecordBatch.from_arrays([batch.column("node"), *lists], names=["node", "items", "bits"])

    texts = df.select(df[key].alias("node"), F.xxhash64(df[text]).alias("print"), df[text].alias("text"))
    return texts.join(wanted, ["node", "print"]).select("node", "text").mapInArrow(full, "node long, items array<long>, bits array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (child, root) whose sets share at least ``percent`` of their common union."""
    of = lambda name: sets.select(F.col("node").alias(name), F.col("items").alias(f"{name}_items"))
    shared = F.size(F.array_intersect("child_items", "root_items")).cast("long")
    both = F.size("child_items") + F.size("root_items") - shared
    return pairs.join(of("child"), "child").join(of("root"), "root").where(100 * shared >= percent * both).select("child", "root")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row: ``key``, ``n_shingles``, ``component_id`` (the smallest key that it is linked with over any
    number of steps, its own included) and ``kept`` (whether that is its own).

    Texts are compared with A-Z in lower case.  One without words is linked with nothing.  ``key`` is a
    whole number; rows that share it count as one text with several sets, and rows without it are kept.
    """
    signed = stored(_signed(df, key, text, words))
    classes = stored(signed.where("n > 0 and key is not null").groupBy("one", "two").agg(F.min(F.struct("key", "print", "n", "bands")).alias("c"))
                     .select("one", "two", F.col("c.key").alias("node"), F.col("c.print").alias("print"), F.col("c.n").alias("n"), F.col("c.bands").alias("bands")))

    # the text that others were copied from agrees with most of them: its bands are the largest
    members = classes.select("node", "n", F.explode("bands").alias("band"))
    sizes = stored(members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"))
    shared = stored(members.join(sizes, "band"))
    central = stored(shared.groupBy("node").agg(F.sum("size").alias("weight")))
    shared = stored(shared.drop("size").join(central, "node"))
    first = stored(shared.groupBy("band").agg(F.max(F.struct("weight", "node", "n")).alias("first"))
                   .select("band", F.col("first.node").alias("root"), F.col("first.n").alias("root_n")))
    similar = lambda a, b: (100 * F.least(a, b) >= percent * F.greatest(a, b))
    pairs = stored(shared.join(first, "band").where((F.col("node") != F.col("root")) & similar(F.col("n"), F.col("root_n"))).select(F.col("node").alias("child"), "root").distinct())
    wanted = stored(shared.select("node").distinct().join(classes.select("node", "print"), "node"))
    sets = stored(_sets(df, key, text, words, wanted))
    groups = components(_confirmed(pairs, sets, percent))

    # bands that still hold several groups
    up = groups.withColumnsRenamed({"child": "node", "root": "up"})
    grouped = stored(shared.join(up, "node", "left").select("band", "node", "n", F.coalesce("up", "node").alias("up")))
    mixed = grouped.groupBy("band").agg(F.min("up").alias("a"), F.max("up").alias("b")).where("a < b").select("band")
    centres = first.join(mixed, "band").select("band", "root").join(grouped.select("band", F.col("node").alias("root"), F.col("up").alias("centre_up")), ["band", "root"])
    apart = stored(grouped.join(stored(centres), "band").where("node != root").join(sets.select("node", "bits"), "node")
                   .select("band", "node", "n", "up", "bits", (F.col("up") != F.col("centre_up")).alias("outside")))
    a, b = (apart.select("band", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "up", "bits", "outside")]) for side in "ab")
    once = ~F.col("outside_b") | (F.col("node_a") < F.col("node_b"))
    differ = sum(F.bit_count(F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))) for i in range(BITS // 64))
    near = differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    across = stored(a.where("outside_a").join(b, "band").where((F.col("up_a") != F.col("up_b")) & once & similar(F.col("n_a"), F.col("n_b")) & near)
                    .select(F.col("node_a").alias("child"), F.col("node_b").alias("root")).distinct())
    if not across.isEmpty():
        groups = components(groups.unionByName(_confirmed(across, sets, percent)))

    named = stored(classes.select("one", "two", "node").join(groups.withColumnRenamed("child", "node"), "node", "left")
                   .select(F.col("one").alias("_one"), F.col("two").alias("_two"), F.coalesce("root", "node").alias("group")))
    same = (F.col("one") == F.col("_one")) & (F.col("two") == F.col("_two")) & (F.col("n") > 0)
    return signed.join(named, same, "left").withColumn("group", F.when(F.col("key").isNotNull(), F.coalesce("group", "key"))).select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.col("group").alias("component_id"),
        F.col("key").eqNullSafe(F.col("group")).alias("kept"))


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``df`` with one text of each group of near duplicates, the one with the smallest key."""
    own_key, = spare(df, "_key")
    gone = stored(near_duplicates(df, key, text, words, percent).where("not kept").select(F.col(key).alias(own_key)).distinct())
    return df.join(gone, df[key] == gone[own_key], "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates by pairs of words."""
    return near_duplicates(documents(spark, tables_dir), words=2)
