"""Word counts and tokenisation over lines of text.

Counting is ``explode`` + ``groupBy(word).count()``: a partial count per task collapses frequent
words before the shuffle, so the steep frequency curve of natural text never concentrates
rows on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import lowercase, nonempty_tokens, tokens_jvm, tokens_sql
from quarry.operators import join_lookup, top_k_ranked
from quarry.session import checkpointed
from quarry.tables import read_table

# DuckDB forms of the two tokenisers.
TOKENS_SQL_DUCKDB = "string_split(value, ' ')"
TOKENS_JVM_DUCKDB = """CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(value, ' '), ' ') END"""


def word_counts(lines: DataFrame, line_col: str = "value", lower: bool = True) -> DataFrame:
    """(word, count) for JVM-split tokens, lower-cased when ``lower``; the empty token counts."""
    token = F.explode(tokens_jvm(line_col)).alias("word")
    words = lines.select(token)
    if lower:
        words = words.select(lowercase("word").alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word counts over every line (JVM-style split; the empty token counts)."""
    return word_counts(read_table(spark, tables_dir, "text_lines"))


FILE_WORD_COUNT_SQL = f"""
SELECT lower(w) AS word, count(*) AS count FROM (SELECT unnest({TOKENS_JVM_DUCKDB}) AS w FROM text_lines) GROUP BY 1
"""


def words_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(count, word) in ascending count, then word; a range-partitioned global sort."""
    counts = word_counts(read_table(spark, tables_dir, "text_lines"))
    return counts.select("count", "word").orderBy("count", "word")


WORDS_BY_FREQUENCY_SQL = f"""
SELECT count(*) AS count, lower(w) AS word FROM (SELECT unnest({TOKENS_JVM_DUCKDB}) AS w FROM text_lines)
GROUP BY 2 ORDER BY 1, 2
"""


def _tokenized(lines: DataFrame, tokens) -> DataFrame:
    exploded = lines.select("line_id", F.posexplode(tokens).alias("p", "token"))
    return exploded.select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "token")


def tokenize_lines_jvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (line, position) token, empty pieces at the end of a line dropped."""
    return _tokenized(read_table(spark, tables_dir, "text_lines"), tokens_jvm("value"))


TOKENIZE_LINES_JVM_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, {TOKENS_JVM_DUCKDB} AS t FROM text_lines)
"""


def tokenize_lines_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (line, position) token, every empty piece kept."""
    return _tokenized(read_table(spark, tables_dir, "text_lines"), tokens_sql("value"))


TOKENIZE_LINES_SQL_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, {TOKENS_SQL_DUCKDB} AS t FROM text_lines)
"""


def _nonempty_lower_words(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(nonempty_tokens(tokens_jvm("value"))).alias("w")).select(
        lowercase("w").alias("word"))


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct lower-cased non-empty words, and the exact number of such
    tokens."""
    words = _nonempty_lower_words(read_table(spark, tables_dir, "text_lines"))
    return words.agg(F.approx_count_distinct("word", rsd).alias("distinct_words"),
                     F.count(F.lit(1)).alias("tokens"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lower-cased non-empty words, ties by word, ranked 1..k."""
    words = _nonempty_lower_words(read_table(spark, tables_dir, "text_lines"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_k_ranked(counts, [F.desc("count"), F.asc("word")], k)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM (
  SELECT lower(w) AS word, count(*) AS count FROM (SELECT unnest({TOKENS_JVM_DUCKDB}) AS w FROM text_lines)
  WHERE w <> '' GROUP BY 1)
ORDER BY count DESC, word LIMIT 20
"""


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank lines, non-empty words and characters (code points)."""
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value").rlike(r"^\s*$"), 1)).alias("empty_lines"),
        F.sum(F.size(nonempty_tokens(tokens_sql("value")))).cast("bigint").alias("words"),
        F.sum(F.length("value")).cast("bigint").alias("chars"))


WORD_COUNT_PER_FILE_SQL = """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE regexp_matches(value, '^\\s*$')) AS empty_lines,
       CAST(sum(len(list_filter(string_split(value, ' '), lambda x: x <> ''))) AS BIGINT) AS words,
       CAST(sum(length(value)) AS BIGINT) AS chars
FROM text_lines GROUP BY file_name
"""


KEYWORDS = 10


def keywords(lines: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words that best set each file of ``lines`` (file_name, value) apart from the others.

    A word scores its count in the file times ln(files / files that have it), so one that every file has never
    counts.  Equal scores go by word.  Files are ranked after each task has kept only its best ``k`` words of
    each, so a file of any length is spread over many tasks.
    """
    files = lines.select("file_name").distinct().count()
    words = lines.select("file_name", F.explode(nonempty_tokens(tokens_sql("value"))).alias("word"))
    counts = checkpointed(words.groupBy("file_name", lowercase("word").alias("word")).agg(F.count("*").alias("count")))
    spread = counts.groupBy("word").agg(F.count("*").alias("files")).where(F.col("files") < files)
    scored = join_lookup(counts, checkpointed(spread), "word").withColumn("score", F.col("count") * F.log(F.lit(files) / F.col("files")))
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("file_name", "rank", "word", "count", "score")


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best set each text file apart from the others."""
    return keywords(read_table(spark, tables_dir, "text_lines"))


FILE_KEYWORDS_SQL = f"""
WITH w AS (SELECT file_name, lower(w) AS word, count(*) AS count
           FROM (SELECT file_name, unnest(string_split(value, ' ')) AS w FROM text_lines) WHERE w <> '' GROUP BY 1, 2),
     scored AS (SELECT *, count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS score FROM w)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, score
FROM scored WHERE score > 0 QUALIFY rank <= {KEYWORDS}
"""
