"""Toxicity scores from weak supervision.

Many simple voters - words of a lexicon, word beginnings that are much more frequent in texts known to
be toxic, and patterns such as shouting - each say "toxic" or nothing.  A generative model estimates
from their agreement how often each is right and which ones repeat each other, and gives every
training text a probability.  A linear classifier learns these probabilities and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import documents
from quarry.llm.language import fold
from quarry.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
HEAD = 4  # letters in the shortest beginning that votes
LONGEST_HEAD = 7
STRETCH = 300
LEXICON = ["awful", "clown", "creep", "crap", "damn", "dirtbag", "disgusting", "dumb", "fool", "freak", "garbage",
           "hate", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "pig", "scum", "shut", "stupid",
           "trash", "ugly", "vermin", "worthless"]
PATTERNS = {
    "shouting": re.compile(r"\b[A-Z]{4,}\b.*\b[A-Z]{4,}\b"),
    "exclamations": re.compile(r"!{2,}"),
    "address": re.compile(r"\byou(?:'re| are)? (?:a|an|such|so)\b", re.IGNORECASE),
}
TRAINING_TEXTS = 12_000
MINED_VOTERS = 300


class Voters(NamedTuple):
    """Beginnings of words and how often each must occur to be a sign (once, or so many times in every
    ``STRETCH`` words); the patterns come after them."""

    levels: dict[str, int]
    numbers: dict[str, int]
    starts: set[str]

    @classmethod
    def of(cls, levels: dict[str, int]) -> "Voters":
        return cls(levels, {h: n for n, h in enumerate(levels)}, {h[:HEAD] for h in levels})


class ToxicityModel(NamedTuple):
    voters: Voters
    weights: np.ndarray  # of each voter, and of all words and beginnings together
    bias: float


def heads_of(words: list[str]) -> Counter:
    """How often each beginning of 4 to 7 letters (or whole shorter word) occurs."""
    return Counter(w[:n] for w in words for n in range(min(HEAD, len(w)), min(LONGEST_HEAD, len(w)) + 1))


def hits(voters: Voters, text: str | None) -> dict[int, float]:
    """The voters that find something in a text, and how much (1 or more)."""
    if not text:
        return {}
    words, found = WORD.findall(text.lower()), {}
    stretches = max(1.0, len(words) / STRETCH)
    for head, times in heads_of([w for w in words if w[:HEAD] in voters.starts]).items():
        level = voters.levels.get(head)
        if level == 1:
            found[voters.numbers[head]] = times
        elif level and times / stretches >= level:
            found[voters.numbers[head]] = times / stretches - level + 1
    for n, pattern in enumerate(PATTERNS.values(), len(voters.levels)):
        if pattern.search(text):
            found[n] = 1
    return found


def mined_heads(texts: DataFrame, most: int = MINED_VOTERS) -> dict[str, int]:
    """Beginnings of words that mark toxic texts: found in five of them at least, and seldom elsewhere,
    each with the lowest level at which that is so.  ``texts``: text, toxic."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = WORD.findall(text.lower())
                stretches = max(1.0, len(words) / STRETCH)
                for head, times in heads_of(words).items():
                    sums[toxic].update((head, n) for n in (1, 2, 3) if n == 1 or times / stretches >= n)
        for toxic, found in sums.items():
            yield pd.DataFrame([(h, n, toxic, c) for (h, n), c in found.items()], columns=["head", "level", "toxic", "n"])

    rows = texts.dropDuplicates(["text"]).mapInPandas(counted, "head string, level int, toxic int, n long")
    sums = rows.groupBy("head", "level").agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum("n").alias("n"))
    marks = sums.where("bad >= 0.7 * (n + 2)").groupBy("head").agg(F.min(F.struct("level", "bad")).alias("m"))
    best = marks.orderBy(F.desc("m.bad"), F.length("head"), "head").limit(most)
    return {r["head"]: r["m"]["level"] for r in best.collect()}


def posterior(votes: np.ndarray, start: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The probability that each text is toxic, given who voted (texts x voters, 0 or 1).

    Expectation maximisation from the probabilities ``start``.  Voters that agree more than the truth
    explains share their weight; one that stays silent says nothing while others vote.
    """
    p = start.astype(float)
    telling = votes.T @ p > 0.5 * votes.sum(axis=0)  # right more often than not, by the start
    votes = votes[:, telling]
    voted = votes.any(axis=1)
    share = {v: (p[voted == v].sum() + 0.1) / ((voted == v).sum() + 0.2) for v in (False, True)}
    prior = np.where(voted, share[True], share[False])  # of texts with and without any vote; it stays
    for _ in range(rounds):
        right = (votes.T @ p + 1) / (p.sum() + 20)
        wrong = (votes.T @ (1 - p) + 0.1) / ((1 - p).sum() + 20)
        rest = votes - np.outer(p, right) - np.outer(1 - p, wrong)
        spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        shared = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        shared[shared < 0.3] = 0  # chance
        np.fill_diagonal(shared, 1)
        score = np.log(prior / (1 - prior)) + votes @ (np.log(right / wrong) / shared.sum(axis=0))
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return p


def fit_linear(x: np.ndarray, p: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.append(np.full(len(w) - 1, ridge), 1e-3)
    for _ in range(rounds):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (q - p) + penalty * w
        w -= np.linalg.solve((x * (q * (1 - q) + 1e-6)[:, None]).T @ x + np.diag(penalty), slope)
    return w[:-1], float(w[-1])


def train(texts: DataFrame) -> ToxicityModel:
    """A model from texts (text, toxic 0 or 1); their number must be bounded, as their votes are brought
    together in one place.  Without any, each voter counts alike."""
    voters = Voters.of(dict.fromkeys(LEXICON, 1) | mined_heads(texts))
    heads = len(voters.levels)

    def voted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [hits(voters, t) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"].to_numpy(), "voters": [list(f) for f in found], "times": [list(f.values()) for f in found]})

    rows = texts.mapInPandas(voted, "toxic int, voters array<int>, times array<double>").toPandas()
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(voters, np.append(np.zeros(heads + len(PATTERNS)), 3.0), -2.0)
    times = np.zeros((len(rows), heads + len(PATTERNS)))
    for line, who, n in zip(times, rows["voters"], rows["times"]):
        line[who] = n
    votes = np.column_stack([times >= 1, times >= 2]).astype(float)  # once, and again
    p = posterior(votes, np.clip(rows["toxic"].to_numpy(), 0.02, 0.98))
    together = times[:, :heads].sum(axis=1)
    return ToxicityModel(voters, *fit_linear(np.log1p(np.column_stack([times, together])), p))


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """``df`` with a toxicity score from 0 to 1 for each whole text (a column of that name is replaced).
    NULL and empty texts get the score of a text without any vote."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # a few hundred words and weights
    kept = [c for c in df.columns if c != out]

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters, weights, bias = shared.value
        for batch in batches:
            sums = []
            for t in batch[text]:
                found = hits(voters, t)
                together = sum(n for v, n in found.items() if v < len(voters.levels))
                sums.append(bias + weights[-1] * np.log1p(together) + sum(weights[v] * np.log1p(n) for v, n in found.items()))
            yield batch[kept].assign(**{out: 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30)))})

    schema = df.select(*[f"`{c}`" for c in kept]).withColumn(out, F.lit(0.0)).schema
    return df.mapInPandas(scored, schema)


def training_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> DataFrame:
    """At most ``most`` labelled texts, picked by a hash of their id: text, toxic."""
    picked = (labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.join(F.broadcast(picked), "doc_id").select("text", "toxic").where("text is not null")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    known = read_table(spark, tables_dir, "labels").where(~held_out)
    model = train(training_texts(docs.select("doc_id", "text"), known))
    scored = with_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
