"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import documents, mix64

LETTER = re.compile(r"[^\W\d_]")
BUCKETS = 1 << 16
LONGEST = 3  # characters in an n-gram
TEXTS_PER_LANGUAGE = 2000
HASHES = 1 << 62  # so many that a few texts of any number of them are a share above 0
CHARS_AT_ONCE = 1 << 18
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    names: list[str]
    priors: np.ndarray  # log share of each language
    weights: np.ndarray  # log probability of each n-gram bucket, a row for each language


def _buckets(text: str) -> Iterator[np.ndarray]:
    """For each length of n-gram, the bucket of the one that starts at each character."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    gram = np.zeros(len(letters), dtype=np.uint64)
    for n in range(LONGEST):
        gram = gram[:len(letters) - n] * np.uint64(1 << 21) + letters[n:]
        yield (mix64(gram + np.uint64(n)) >> np.uint64(48)).astype(np.int64)


def _joined(texts: list[str]) -> Iterator[tuple[int, int, str, np.ndarray, int]]:
    """Groups of texts put together (with white space after each), where each starts, and how many characters
    count.  A text of more than ``CHARS_AT_ONCE`` characters comes in several groups; each ends with a few
    characters of the next, so that n-grams across the cut are found, once."""
    group, starts, size, first = [], [], 0, 0
    for at, text in enumerate(texts):
        text += " " * LONGEST
        for start in range(0, len(text), CHARS_AT_ONCE):
            if group and size + len(text) - start > CHARS_AT_ONCE:
                yield first, at, "".join(group), np.array(starts), size
                group, starts, size = [], [], 0
            if not group:
                first = at
            piece = text[start:start + CHARS_AT_ONCE]
            group.append(piece)
            starts.append(size)
            size += len(piece)
            if start + CHARS_AT_ONCE < len(text):
                following = text[start + CHARS_AT_ONCE:start + CHARS_AT_ONCE + LONGEST - 1]
                yield first, at + 1, "".join(group) + following, np.array(starts), size
                group, starts, size = [], [], 0
    if group:
        yield first, len(texts), "".join(group), np.array(starts), size


def _prepared(texts: pd.Series) -> list[str]:
    return [" " + t.lower() if t else " " for t in texts]


def train(labelled: DataFrame, text: str = "text", language: str = "lang", texts: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model learned from about ``texts`` whole texts of each language, picked by a hash of the text.

    Rows without text or language are left out.  Counting runs on the cluster; what comes back has at
    most one row for each language and bucket.
    """
    known = labelled.select(labelled[text].alias("text"), labelled[language].alias("lang")).dropna()
    shares = known.groupBy("lang").agg(F.count("*").alias("n")).toPandas()
    if shares.empty:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS), dtype=np.float32))
    picked = F.lit(False)
    for name, n in shares.itertuples(index=False):
        picked = picked | ((F.col("lang") == name) & (F.xxhash64("text").bitwiseAND(HASHES - 1) < HASHES * min(texts, int(n)) // int(n)))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = sums.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for _, _, joined, _, size in _joined(_prepared(rows["text"])):
                    for found in _buckets(joined):
                        total += np.bincount(found[:size], minlength=BUCKETS)
        for lang, total in sums.items():
            there = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": there, "n": total[there]})

    sample = known.where(picked).repartition(8)
    counts = sample.mapInPandas(counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(shares["lang"])
    sums = np.full((len(names), BUCKETS), 0.5)
    sums[counts["lang"].map({n: i for i, n in enumerate(names)}), counts["bucket"]] += counts["n"]
    shares = shares.set_index("lang")["n"].reindex(names).to_numpy()
    return LanguageModel(names, np.log(shares / shares.sum()), np.log(sums / sums.sum(axis=1, keepdims=True)).astype(np.float32))


def classify(model: LanguageModel, texts: pd.Series) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability; ``und`` with 0 where a text is NULL or
    has no letters (or the model knows no language)."""
    scores = np.tile(model.priors, (len(texts), 1))
    for first, last, joined, starts, size in _joined(_prepared(texts)) if model.names else ():
        for found in _buckets(joined):
            for i, weights in enumerate(model.weights):
                scores[first:last, i] += np.add.reduceat(weights[found[:size]], starts, dtype=np.float64)
    lettered = np.array([bool(t and LETTER.search(t)) for t in texts], dtype=bool) & bool(model.names)
    if not model.names:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best = scores.argmax(axis=1)
    sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], np.where(lettered, sure, 0.0)


def with_language(df: DataFrame, model: LanguageModel, text: str = "text", out: str = "lang_pred", score: str = "score") -> DataFrame:
    """``df`` with the predicted language of each whole text and its probability (columns of those names are
    replaced); see :func:`classify` for NULL and texts without letters.  Only the texts go through Python."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # a row of 2^16 numbers for each language

    @F.pandas_udf("name string, sure double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, sure = classify(shared.value, texts)
            yield pd.DataFrame({"name": names, "sure": sure})

    found = predicted(df[text])
    return df.select(*[f"`{c}`" for c in df.columns if c not in (out, score)], found["name"].alias(out), found["sure"].alias(score))


def has_letters(text: Column) -> Column:
    """Whether a text has any of the characters that ``LETTER`` finds; false for NULL."""
    return F.coalesce(text.rlike(r"[\p{L}\p{Nl}\p{No}]"), F.lit(False))


def fold(key: Column, folds: int) -> Column:
    """A lasting split of rows by their key."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
