"""Mixing the sources of a corpus to target weights by systematic sampling.

Each document of a source is expected as many times as the source's target is larger than the source.
Its documents are laid end to end on a line, each as long as that number, and marks at distance one,
moved by one random offset per source, say how often each document is taken.  The line is ordered by
size, so every stretch of it is sampled in proportion and the words taken come close to the target.
Of several offsets drawn for a source the one that comes closest is used, which matters for small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import documents, spare, stored

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_STRETCH = 1 << 20
LEAST_STRETCHES = 16
MOST_COPIES = 3
OFFSETS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Per source: ``source_size`` and ``target``.  ``sizes``: source, source_size (one row for each).

    Sources weigh 1, 2, 3, 1, ... in the order of their names (NULL last) and share the size of all.
    None gets more than ``most`` times its own size; the rest of its share goes to the others by
    weight.  So target = min(most * size, level * weight), and the level is found by going through
    the sources from the first that reaches its limit to the last.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    limited = (sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
               .withColumn("limit", F.col("source_size").cast("double") * most)
               .withColumn("reached", F.col("limit") / F.col("weight")))
    by_limit = Window.orderBy("reached", F.col("source").isNull(), "source")
    everything, before = Window.partitionBy(), by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = limited.withColumn("level", level)
    final = F.min(F.when(F.col("level") <= F.col("reached"), F.struct("reached", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least("limit", F.coalesce(final, F.lit(0.0)) * F.col("weight")).alias("target"))


def copies_to_take(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 11) -> DataFrame:
    """Per row of ``df``: ``key``, ``source``, ``size`` (words), ``source_size``, ``target``, and how many
    ``copies`` of it the mix takes (0 to 3).

    Texts without words (NULL too) have size 0.  The offsets depend on ``seed`` and the source's name
    only, and the order of equal rows does not matter, so the same rows always give the same mix.

    No task sees a whole source: a source's line is cut by size and a hash of the key into stretches,
    their numbers of documents are added up, and each stretch is then ordered by itself.
    """
    sized = stored(df.select(df[key].alias("key"), df[source].alias("source"), word_count(df[text]).alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    stretches = max(LEAST_STRETCHES, sized.count() // ROWS_PER_STRETCH)
    sized = (sized.withColumn("band", F.floor(F.log2(F.col("size") + 1.0) * 16))
             .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(stretches))))
    place = ["source", "band", "part"]
    before = Window.partitionBy("source").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    counted = (sized.groupBy(*place).agg(F.count("*").alias("n"))
               .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
               .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))))
    counted = stored(counted.select(*[F.col(c).alias(f"_{c}") for c in place], "start", "source_size", "target"))

    here = F.row_number().over(Window.partitionBy("_source", "_band", "_part").orderBy("size", "key")) + F.col("start")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = F.lit(True)
    for c in place:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    laid = stored(sized.join(counted, same).select("key", "source", "size", "source_size", "target", here.alias("here"), rate.alias("rate")))

    def copies(offset: Column) -> Column:
        return F.least(F.floor(F.col("here") * F.col("rate") + offset) - F.floor((F.col("here") - 1) * F.col("rate") + offset), F.lit(MOST_COPIES))

    offsets = [F.pmod(F.xxhash64(F.lit(seed + n), F.coalesce("source", F.lit(""))), F.lit(1024)) / 1024.0 for n in range(OFFSETS)]
    missed = laid.groupBy("source").agg(F.first("target").alias("goal"), *[F.sum(copies(o) * F.col("size")).alias(f"taken{n}") for n, o in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{n}") - F.col("goal")), o.alias("offset")) for n, o in enumerate(offsets)]))
    drawn = missed.select(F.col("source").alias("_source"), nearest["offset"].alias("offset"))
    return laid.join(drawn, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", copies(F.col("offset")).alias("copies"))


def mixed(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``df`` with each row as many times as the mix takes it; rows that it does not take go.

    Rows that share a key are taken equally often, as often as the first of them.
    """
    own_key, copies, copy = spare(df, "_key", "_copies", "_copy")
    taken = copies_to_take(df, key, text, source).where("copies > 0")
    times = stored(taken.groupBy(F.col(key).alias(own_key)).agg(F.min("copies").alias(copies)))
    found = df.join(times, df[key].eqNullSafe(times[own_key]))
    return found.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).select(*df.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    return copies_to_take(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
