"""Benchmark passages in training texts, found through a positional inverted index.

The index lists, for each word of a shard of texts, the places where it stands.  To find a phrase, the list
of its rarest word is taken, and each further word keeps only those places where it stands at the right
distance too (or near it).  Phrases travel to the index in blocks of bounded size, so texts are read once,
when the index is made, and never moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import documents, slices, text_bytes, written
from quarry.llm.shingles import word_hashes
from quarry.tables import read_table

WORDS = 10  # in a phrase
SHARD_BYTES = 1 << 20
BLOCK_WORDS = 1 << 20  # of phrases that are looked up at once
PIECE_WORDS = 1 << 12
PLACES_AT_ONCE = 1 << 21
GAP = 64  # numbers left out between two texts of a shard, so that nothing reaches from one into the next

# Words are runs of digits, letters and anything beyond ASCII.
BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def positional_index(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of all words of ``text``, a row for each shard of about a megabyte (or one longer text).

    ``keys`` and ``sizes`` list the shard's rows and their numbers of words (0 for NULL).  ``terms`` holds the
    hashes of its different words in order, ``counts`` how often each occurs, and ``places`` where.
    """
    source = df.select(df[key].alias("key"), df[text].alias("text"))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, starts = text_bytes(batch.column("text"))
            for a, b in slices(starts, SHARD_BYTES):
                hashes, before = word_hashes(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], BETWEEN)
                sizes = np.diff(before)
                order = np.argsort(hashes, kind="stable")
                terms, counts = np.unique(hashes, return_counts=True)
                places = np.arange(len(hashes)) + GAP * np.repeat(np.arange(b - a), sizes)
                lists = [pa.array([x.tobytes()], pa.binary()) for x in (terms, counts.astype(np.int32), places[order].astype(np.int32))]
                keys = pa.ListArray.from_arrays([0, b - a], pa.concat_arrays([batch.column("key").slice(a, b - a)]))
                yield pa.RecordBatch.from_arrays([pa.array([shard]), keys, pa.array([sizes], pa.list_(pa.int64())), *lists],
                                                 names=["shard", "keys", "sizes", "terms", "counts", "places"])
                shard += 1

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(indexed, f"shard long, keys array<{kind}>, sizes array<long>, terms binary, counts binary, places binary")


def _phrase_words(df: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """The texts to look for as hashes of words, long ones in pieces that overlap: item, terms."""
    source = df.select(df[key].alias("item"), df[text].alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column("text"))
            found = []
            for a, b in slices(starts, SHARD_BYTES):
                hashes, before = word_hashes(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], BETWEEN)
                found += np.split(hashes.view(np.int64), before[1:-1])
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(found, pa.list_(pa.int64()))], names=["item", "terms"])

    terms = source.mapInArrow(hashed, f"item {source.schema['item'].dataType.simpleString()}, terms array<long>").where("size(terms) > 0")
    firsts = F.sequence(F.lit(1), F.greatest(F.size("terms") - words + 1, F.lit(1)), F.lit(PIECE_WORDS))
    return terms.select("item", F.explode(F.transform(firsts, lambda i: F.slice("terms", i, PIECE_WORDS + words - 1))).alias("terms"))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as counted, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _intersected(postings: tuple[np.ndarray, ...], asked: np.ndarray, first: np.ndarray, words: int, slack: int) -> np.ndarray:
    """Where the phrases ``asked[first:first + words]`` stand: rows of phrase, lowest and highest place, and
    whether word follows word."""
    terms, counts, places = postings
    starts = np.cumsum(counts) - counts
    where = np.minimum(np.searchsorted(terms, asked), len(terms) - 1)
    often = np.where(terms[where] == asked, counts[where], 0)
    window = first[:, None] + np.arange(words)
    alive = np.flatnonzero(often[window].min(axis=1) > 0)
    order = np.argsort(often[window[alive]], axis=1, kind="stable")  # the rarest word of each phrase first
    listed = (np.repeat(np.arange(len(terms)), counts) << 32) + places
    found = []
    total = np.cumsum(often[first[alive] + order[:, 0]])
    parts = np.searchsorted(total, np.arange(PLACES_AT_ONCE, total[-1] + PLACES_AT_ONCE, PLACES_AT_ONCE)) if len(total) else []
    for part in np.split(np.arange(len(alive)), parts):
        rare = where[first[alive[part]] + order[part, 0]]
        phrase = np.repeat(part, counts[rare])
        start = places[_ranges(starts[rare], counts[rare])] - order[phrase, 0]
        low, high, exact = start + order[phrase, 0], start + order[phrase, 0], np.ones(len(start), dtype=bool)
        for n in range(1, words):
            term, expected = where[first[alive[phrase]] + order[phrase, n]] << 32, start + order[phrase, n]
            at = np.minimum(np.searchsorted(listed, term + expected - slack), len(listed) - 1)
            there = (listed[at] >= term) & (listed[at] <= term + expected + slack)
            if slack:
                right = np.minimum(np.searchsorted(listed, term + expected), len(listed) - 1)
                exact &= listed[right] == term + expected
                at = np.where(listed[right] == term + expected, right, at)
            low, high = np.minimum(low, listed[at] - term), np.maximum(high, listed[at] - term)
            phrase, start, low, high, exact = (x[there] for x in (phrase, start, low, high, exact))
        found.append(np.stack([alive[phrase], low, high, exact], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 4), dtype=np.int64)


def _joined_up(owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of the same owner that overlap or touch, as one each: owner, low, high."""
    order = np.lexsort((low, owner))
    owner, low, high = owner[order], low[order], high[order]
    reach = np.maximum.accumulate((owner << 32) + high)
    opens = np.ones(len(low), dtype=bool)
    opens[1:] = (owner[1:] << 32) + low[1:] > reach[:-1] + 1
    first = np.flatnonzero(opens)
    return owner[first], low[first], reach[np.append(first[1:], len(low)) - 1] - (owner[first] << 32) if len(first) else high


def passages(index: DataFrame, phrases: DataFrame, key: str = "item_id", text: str = "text", words: int = WORDS, slack: int = 0) -> DataFrame:
    """The places of ``phrases`` in an index: shard, number (of the row in its shard), ``key``, first_word and
    last_word (from 0), exact.

    A phrase is any run of ``words`` words of a text, or all words of a shorter one; places of neighbouring
    phrases are joined up.  With ``slack`` (less than 64), words may each stand up to so many places off, and
    ``exact`` tells apart where they do not.  A-Z count as a-z.  Texts without words are never found.
    """
    spark = index.sparkSession
    pieces = written(_phrase_words(phrases, key, text, words), "phrases")
    kind = pieces.schema["item"].dataType.simpleString()
    blocks = max(1, -(-(pieces.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_WORDS))
    schema = f"shard long, number long, `{key}` {kind}, first_word long, last_word long, exact boolean"

    def found_in(block: pa.Table) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value.column("item").combine_chunks()
            lists = shared.value.column("terms").combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            asked = lists.flatten().to_numpy().view(np.uint64)
            begins = np.cumsum(sizes) - sizes
            for batch in batches:
                for shard, rows, *postings in zip(*(batch.column(c) for c in ("shard", "sizes", "terms", "counts", "places"))):
                    postings = [np.frombuffer(p.as_py(), dtype=t) for p, t in zip(postings, (np.uint64, np.int32, np.int32))]
                    if not len(postings[0]):
                        continue
                    rows = rows.values.to_numpy()
                    texts = np.cumsum(rows) - rows + GAP * np.arange(len(rows))
                    for length in np.unique(np.minimum(sizes, words)):
                        own = np.flatnonzero(np.minimum(sizes, words) == length)
                        counts = sizes[own] - length + 1
                        spans = _intersected((postings[0], postings[1].astype(np.int64), postings[2].astype(np.int64)), asked, _ranges(begins[own], counts), length, slack)
                        number = np.searchsorted(texts, spans[:, 1], side="right") - 1
                        item = np.repeat(own, counts)[spans[:, 0]]
                        for exact in (True, False)[:1 + (slack > 0)]:
                            mine = spans[:, 3] == exact
                            group, back = np.unique(np.stack([number[mine], item[mine]]), axis=1, return_inverse=True)
                            group_of, low, high = _joined_up(back.reshape(-1), spans[mine, 1], spans[mine, 2])
                            n, i = group[:, group_of]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(n), shard.as_py())), pa.array(n), items.take(pa.array(i)), pa.array(low - texts[n]), pa.array(high - texts[n]),
                                 pa.array(np.full(len(n), exact))], names=["shard", "number", key, "first_word", "last_word", "exact"])

        return index.select("shard", "sizes", "terms", "counts", "places").mapInArrow(searched, schema)

    dealt = F.pmod(F.xxhash64("terms"), F.lit(blocks))
    return reduce(DataFrame.unionAll, [found_in(pieces.where(dealt == n).toArrow()) for n in range(blocks)])


def contamination_report(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """Per row of ``df``: ``key``, ``n_words``, ``n_hit`` (words inside any passage of ``benchmark``),
    ``n_items`` and ``items`` (those whose passages it has, sorted as text) and ``contaminated``.

    Rows that repeat a key are told apart.  NULL has no words.  An item without id is listed as empty text.
    """
    index = written(positional_index(df, key, text), "positional-index")
    found = written(passages(index, benchmark, item, text, words), "passages")
    here = Window.partitionBy("shard", "number").orderBy("first_word", "last_word")
    reached = F.coalesce(F.max("last_word").over(here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    fresh = F.greatest(F.col("last_word") - F.greatest(reached, F.col("first_word") - 1), F.lit(0))
    hits = found.withColumn("fresh", fresh).groupBy("shard", "number").agg(
        F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set(F.coalesce(F.col(item).cast("string"), F.lit("")))).alias("items"))
    rows = index.select("shard", F.posexplode(F.arrays_zip("keys", "sizes")).alias("number", "row"))
    return rows.join(hits, ["shard", "number"], "left").select(
        F.col("row.keys").alias(key), F.col("row.sizes").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words and items of the benchmark that it holds."""
    report = contamination_report(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
