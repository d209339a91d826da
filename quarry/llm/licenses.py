"""License phrases and notices in texts, found by diagonal voting.

Every pair of neighbouring words of a text that also stands in a template votes for the place where
the template would begin (word position in the text minus position in the template, a diagonal).
Where all pairs of a phrase vote for one place, the phrase stands there word by word.  For longer
notices, votes of neighbouring diagonals are put together, so that a few words more or less do no harm,
and a span counts when most of the template is in it, in the template's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import ascii_lower, documents

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that must stand word by word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Openings of well-known notices, which may differ by a few words.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution license": "cc-by",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
}
COVERED = 0.8
DRIFT = 3  # words more or less in a whole notice


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case: runs of digits, letters and anything beyond ASCII."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def _pairs(tokens: Column) -> Column:
    return F.transform(tokens, lambda w, i: F.xxhash64(w, F.get(tokens, i + 1)))


def templates(spark: SparkSession) -> DataFrame:
    """A row for each pair of words of each template: template, label, exact, pairs, at, pair."""
    rows = [(t, label, exact, len(t.split()) - 1) for exact, group in ((True, PHRASES), (False, NOTICES)) for t, label in group.items()]
    table = spark.createDataFrame(rows, "template string, label string, exact boolean, pairs int")
    return table.select("*", F.posexplode(_pairs(F.split("template", " "))).alias("at", "pair")).where("at < pairs")


def _in_order(votes: Column) -> Column:
    """How many of the votes (at, word) follow each other both in the template and in the text."""
    start = F.struct(F.lit(-1).alias("at"), F.lit(-1).cast("long").alias("word"), F.lit(0).alias("n"))
    later = lambda last, v: (v["at"] > last["at"]) & (v["word"] > last["word"])
    step = lambda last, v: F.when(later(last, v), F.struct(v["at"].alias("at"), v["word"].alias("word"), (last["n"] + 1).alias("n"))).otherwise(last)
    return F.aggregate(F.array_sort(votes), start, step)["n"]


def license_spans(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The places of templates in texts: key, print (a hash of the text), label, exact, first_word (from
    0), covered (share of the template's pairs).  Rows that repeat key and text count once."""
    voting = df.select(df[key].alias("key"), F.xxhash64(df[text]).alias("print"), words(df[text]).alias("words"))
    voting = voting.select("key", "print", F.posexplode(_pairs(F.col("words"))).alias("word", "pair"))
    votes = voting.join(F.broadcast(templates(df.sparkSession)), "pair")  # a few dozen rows, fixed above
    place = ["key", "print", "template", "label", "exact", "pairs"]
    diagonals = votes.groupBy(*place, (F.col("word") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("seen"))
    within = Window.partitionBy("key", "print", "template").orderBy("diagonal")
    own = F.transform("seen", lambda at: F.struct(at.alias("at"), (F.col("diagonal") + at).cast("long").alias("word")))
    joined = F.flatten(F.collect_list("votes").over(within.rangeBetween(0, DRIFT)))
    found = diagonals.withColumn("votes", own).withColumn("joined", joined).withColumn(
        "covered", F.when(F.col("exact"), F.size("seen")).otherwise(_in_order(F.col("joined"))) / F.col("pairs"))
    found = found.where(F.when(F.col("exact"), F.col("covered") == 1).otherwise(F.col("covered") >= COVERED))
    # a notice may be found from several of its diagonals; the fullest counts
    near = F.col("diagonal") - F.lag("diagonal").over(within) <= DRIFT
    numbered = found.withColumn("starts", F.when(~F.col("exact") & F.coalesce(near, F.lit(False)), 0).otherwise(1)).withColumn("span", F.sum("starts").over(within))
    spans = numbered.groupBy("key", "print", "template", "label", "exact", "span").agg(F.max_by(F.struct("diagonal", "covered"), F.struct("covered", -F.col("diagonal"))).alias("best"))
    return spans.select("key", "print", "label", "exact", F.greatest(F.col("best.diagonal"), F.lit(0)).cast("long").alias("first_word"), "best.covered")


def license_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` of
    these (NULL without any), ``base_labels`` and ``labels`` (with those of notices; empty without any)
    and ``score``, the largest share of a template found.  NULL counts as an empty text."""
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    base = F.when(F.col("exact"), F.col("first_word"))
    found = license_spans(df, key, text).groupBy("key", "print").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), joined("label").alias("labels"), F.max("covered").alias("score"))
    sized = df.select(df[key].alias("_key"), F.xxhash64(df[text]).alias("_print"), F.size(words(df[text])).cast("long").alias("n_words"))
    same = F.col("_key").eqNullSafe(F.col("key")) & (F.col("_print") == F.col("print"))
    return sized.join(found, same, "left").select(
        F.col("_key").alias(key), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_report(documents(spark, tables_dir))
