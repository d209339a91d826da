"""Removal of runs of lines that an earlier text (or an earlier part of the same text) already has.

A line goes when it and a neighbour stood next to each other before.  Of every two neighbouring lines the one
with the smaller hash is the fingerprint of both, so each repeated run has one that is repeated too.  Where a
fingerprint occurs again, it is extended to the lines before and after it, and each of these pairs is traced to
its own first occurrence: so each line of a run meets an earlier text that has it, even where different texts
have different parts of the run.  A single line goes if it is a long passage, or if it is all that its text and
an earlier one have; short lines that many texts share stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import documents, stored

# a character of a script without spaces between words counts as a word
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"(?:[{UNSPACED}]|[^\s{UNSPACED}]++)"
WHITE = " \t\r\f\u000b"  # may fill a blank line
PASSAGE_WORDS = 50  # a line of so many words is a passage of its own


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _counted(first: Column | int, last: Column | int) -> Column:
    """The numbers from ``first`` to ``last``, none if ``last`` is smaller."""
    first, last = (F.lit(n) if isinstance(n, int) else n for n in (first, last))
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _run(print: Column, line: Column, last: Column) -> Column:
    return F.struct(print.alias("print"), line.cast("int").alias("line"), last.cast("int").alias("last"))


def _is_passage(line: Column, words: int) -> Column:
    """Whether a line has so many words.  Fewer than two characters a word are only enough where some are
    words of their own, and these take three bytes or more; other lines need no closer look."""
    perhaps = F.length(line) + F.octet_length(line) >= 2 * (2 * words - 1)
    first = lambda word: line.rlike(rf"^(?:\s*+{word}){{{words}}}")
    return F.when(perhaps, F.when(F.length(line) == F.octet_length(line), first(r"\S++")).otherwise(first(WORD))).otherwise(False)


def fingerprints(hashes: Column, filled: Column, passages: Column) -> Column:
    """The lines that are fingerprints: array of (print, runs).  ``runs`` are the shortest runs around the line
    that count when they are repeated, as (print, line, last): the pairs of neighbouring lines of which it has
    the smaller hash, and the line itself if it is a long passage or the only one of its text.

    ``hashes`` has one for each line, ``filled`` the numbers of the lines that are not blank, ``passages``
    those of the long ones.  A blank line is never a fingerprint.  It counts by its distance from the line
    before the gap and from the one after it, so two blank lines are alike only together with one of those.
    """
    nothing = F.array().cast("array<struct<print:bigint,line:int,last:int>>")

    def around(line: Column, at: Column) -> Column:
        own, before = F.get(hashes, line), F.when(at > 0, F.get(filled, at - 1)).otherwise(-1)
        after = F.coalesce(F.get(filled, at + 1), F.size(hashes))
        earlier, later = F.when(before >= 0, F.get(hashes, before)), F.get(hashes, after)
        pair = lambda print, line: _run(print, line, line + 1)
        runs = F.concat(
            F.transform(_counted(1, line - before - 1), lambda far: pair(F.xxhash64(own, -far), line - far)),
            F.transform(_counted(1, after - line - 1), lambda far: pair(F.xxhash64(own, far), line + far - 1)),
            F.when((before == line - 1) & (own < earlier), F.array(pair(F.xxhash64(earlier, own), before))).otherwise(nothing),
            F.when((after == line + 1) & (own <= later), F.array(pair(F.xxhash64(own, later), line))).otherwise(nothing),
            F.when(F.size(filled) == 1, F.array(_run(F.xxhash64(own, F.lit(0)), line, line))).otherwise(nothing),
            F.when(F.array_contains(passages, line), F.array(_run(own, line, line))).otherwise(nothing))
        return F.struct(own.alias("print"), runs.alias("runs"))

    return F.filter(F.transform(filled, around), lambda f: F.size(f["runs"]) > 0)


def repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Per text with repeated runs: key, print (a hash of the text), ``removed`` (line numbers from 0).

    Texts come in the order of their keys; rows that repeat key and text count as one.
    """
    lines = _lines(F.col("text"))
    numbers = lambda wanted: F.filter(F.transform(lines, lambda l, i: F.when(wanted(l), i)), lambda i: i.isNotNull())
    lined = stored(df.select(df[key].alias("key"), df[text].alias("text")).where("text is not null").select(
        "key", F.xxhash64("text").alias("print"), F.transform(lines, lambda l: F.xxhash64(l)).alias("hashes"),
        numbers(lambda l: F.trim(l, F.lit(WHITE)) != "").alias("filled"), numbers(lambda l: _is_passage(l, passage_words)).alias("passages")).dropDuplicates(["key", "print"]))
    marks = lined.select("key", "print", F.explode(fingerprints(F.col("hashes"), F.col("filled"), F.col("passages"))).alias("mark"))
    marks = marks.select("key", "print", F.col("mark.print").alias("fingerprint"), "mark.runs")
    again = marks.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    matched = stored(marks.join(again, "fingerprint").select("key", "print", F.explode("runs").alias("run")).select("key", "print", F.col("run.print").alias("run"), "run.line", "run.last"))
    here = F.struct("key", "print", "line")
    first = matched.groupBy("run").agg(F.min(here).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = matched.join(first, "run").where(here > F.col("first"))
    return later.select("key", "print", F.explode(F.sequence("line", "last")).alias("line")).groupBy("key", "print").agg(
        F.collect_set("line").alias("removed"))


def without_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Per row: ``key``, ``n_lines``, ``n_removed`` and the ``text`` that is left (NULL stays NULL, with 0
    lines)."""
    removed = stored(repeated_lines(df, key, text, passage_words))
    texts = df.select(df[key].alias("_key"), df[text].alias("_text"), F.xxhash64(df[text]).alias("_print"))
    same = F.col("_key").eqNullSafe(F.col("key")) & (F.col("_print") == F.col("print"))
    lines = _lines(F.col("_text"))
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    left = F.when(F.col("removed").isNull(), F.col("_text")).otherwise(F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n"))
    return texts.join(removed, same, "left").select(
        F.col("_key").alias(key), F.when(F.col("_text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"), left.alias(text))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that earlier ones have."""
    return without_repeated_lines(documents(spark, tables_dir))
